-- uses: line_availability, case_blocks
WITH RECURSIVE walk AS (
    SELECT DISTINCT case_id, line_name, 0 AS stage, NULL::INT AS anchor FROM line_availability
    UNION ALL
    SELECT w.case_id, w.line_name, n.stage,
        CASE WHEN n.operative = a.operative AND round(abs(n.limit_ab - a.limit_ab) + 1e-8, 6) < 0.05
                AND round(abs(n.limit_ba - a.limit_ba) + 1e-8, 6) < 0.05 THEN anchor
            WHEN n.changed THEN n.stage END
    FROM walk w
    JOIN line_availability n ON n.case_id = w.case_id AND n.line_name = w.line_name AND n.stage = w.stage + 1
    LEFT JOIN line_availability a ON a.case_id = w.case_id AND a.line_name = w.line_name AND a.stage = anchor
), spans AS (
    SELECT case_id, line_name, anchor AS stage, min(block) AS first_block, max(block) AS last_block
    FROM walk JOIN case_blocks USING (case_id, stage) GROUP BY case_id, line_name, anchor
)
SELECT case_id, line_name, first_block, last_block,
    if(operative, limit_ab, 0) AS limit_ab, if(operative, limit_ba, 0) AS limit_ba, operative
FROM spans JOIN line_availability USING (case_id, line_name, stage)
