-- uses: case_stages, staged_cases
WITH melting AS (
    SELECT * FROM case_stages WHERE month(case_start) IN (8, 9, 10, 11, 12, 1, 2, 3)
), closing AS (
    SELECT case_id, min(stage) AS end_stage, arg_min(first_block, stage) AS end_block
    FROM melting WHERE month(start_date) = 4 AND previous_month = 3 GROUP BY ALL
), opening AS (
    SELECT case_id, max(stage) AS start_stage, arg_max(first_block, stage) AS start_block
    FROM melting LEFT JOIN closing USING (case_id)
    WHERE month(start_date) = 10 AND previous_month = 9 AND (end_stage IS NULL OR stage < end_stage)
    GROUP BY ALL
)
SELECT case_id, coalesce(start_stage, -1) AS start_stage, coalesce(end_stage, -1) AS end_stage,
    coalesce(start_block, -1) AS start_block, coalesce(end_block, -1) AS end_block
FROM staged_cases LEFT JOIN opening USING (case_id) LEFT JOIN closing USING (case_id)
