-- uses: case_stages, case_blocks, stage_days, period_days
WITH years AS (
    SELECT s.case_id, s.stage,
        1 + count(*) FILTER (s.month_label = 'Abr' AND p.stage > 0 AND p.month_label IS DISTINCT FROM 'Abr')
            OVER (PARTITION BY s.case_id ORDER BY s.stage) AS label_year
    FROM case_stages s LEFT JOIN case_stages p ON p.case_id = s.case_id AND p.stage = s.stage - 1
), covered AS (
    SELECT DISTINCT case_id, stage FROM stage_days JOIN period_days USING (case_id, cal_date)
)
SELECT case_id, block, (row_number() OVER (PARTITION BY case_id ORDER BY block))::INT AS block_index,
    stage, n_hours, label_year::INT AS hydro_year, label_month AS hydro_month,
    printf('Bloque %02d', local_block) AS block_label
FROM case_blocks JOIN covered USING (case_id, stage) JOIN years USING (case_id, stage)
