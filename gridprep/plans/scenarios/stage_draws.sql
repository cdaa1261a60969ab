-- The stages of usable cases, each with its case's settings and its own draw.
-- uses: case_stages, case_settings
SELECT *, year(start_date) - year(case_start) AS c,
    [(((n_scenarios - n_sims + k + c - 1) % n_scenarios + n_scenarios) % n_scenarios + 1)::INT
        FOR k IN range(1, n_sims + 1)] AS draw
FROM case_stages JOIN case_settings USING (case_id) WHERE usable
