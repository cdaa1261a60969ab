-- uses: flow_rows, case_settings
WITH expected AS (
    SELECT case_id, plant, if(n_scenarios >= 1, n_scenarios::BIGINT, NULL) AS n, unnest([1, 2, 3]) AS source_no
    FROM (SELECT DISTINCT case_id, plant FROM flow_rows) LEFT JOIN case_settings USING (case_id)
)
SELECT case_id, plant, source_no, count(DISTINCT scenario) AS n_scenarios, count(q) AS n_values,
    count(*) FILTER (q < 0) AS n_negative, 48 * n - count(q) FILTER (scenario BETWEEN 1 AND n) AS n_missing,
    coalesce(n_missing = 0 AND n_scenarios = n, false) AS complete
FROM expected LEFT JOIN (FROM flow_rows WHERE week_no BETWEEN 1 AND 48) USING (case_id, plant, source_no)
GROUP BY case_id, plant, source_no, n
