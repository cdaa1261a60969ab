-- uses: stage_flows, early_stage_inflows, forecast_scenario_map, case_stages, case_blocks
WITH chosen AS (
    SELECT f.*, if(month(case_start) IN (9, 10, 11, 12, 1, 2, 3) AND stage > 1
        AND month(start_date) NOT IN (4, 9), mapped_scenario, scenario) AS read_at
    FROM stage_flows f JOIN case_stages USING (case_id, stage)
    JOIN forecast_scenario_map USING (case_id, plant, scenario) WHERE kind = 'melt'
), early AS (
    SELECT case_id, plant, scenario AS read_at, stage, round(q + sign(q) * 1e-8, 2) AS early_q
    FROM early_stage_inflows
)
SELECT case_id, plant, block, stage, hydro_month, list(if(stage <= 4, early_q, q) ORDER BY scenario) AS flows
FROM chosen LEFT JOIN early USING (case_id, plant, read_at, stage) JOIN case_blocks USING (case_id, stage)
GROUP BY ALL
