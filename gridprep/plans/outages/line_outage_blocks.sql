-- uses: line_outage_runs, first_lines, staged_cases
WITH candidates AS (
    SELECT case_id, line_name, unnest(range(first_block, last_block + 1))::INT AS block,
        limit_ab, limit_ba, operative, 'computed' AS origin, NULL AS seq
    FROM line_outage_runs
    UNION ALL
    SELECT case_id, entity, unnest(range(first_block, last_block + 1))::INT,
        if(isnan(COLUMNS('limit_..')), NULL, COLUMNS('limit_..')), coalesce(operative, false), 'manual', seq
    FROM block_ranges SEMI JOIN staged_cases USING (case_id) WHERE sheet = 'line' AND entity IS NOT NULL
), winners AS (
    SELECT *, bool_or(origin = 'computed') OVER (PARTITION BY case_id, line_name, block) AS was_computed
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY case_id, line_name, block ORDER BY seq DESC NULLS LAST) = 1
), kept AS (
    SELECT w.* FROM winners w LEFT JOIN first_lines l USING (case_id, line_name)
    WHERE NOT w.operative OR was_computed OR l.seq IS NULL
        OR round(abs(w.limit_ab - l.limit_ab) + 1e-8, 6) > 0.05
        OR round(abs(w.limit_ba - l.limit_ba) + 1e-8, 6) > 0.05
)
SELECT case_id, line_name, coalesce(block, 0) AS block, limit_ab, limit_ba, operative, origin
FROM (SELECT DISTINCT case_id, line_name FROM winners) LEFT JOIN kept USING (case_id, line_name)
