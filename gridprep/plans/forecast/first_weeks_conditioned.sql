-- uses: conditional_inflows, early_stage_inflows, forecast_scenario_map, stochastic_plants
-- uses: case_stages, melt_season, case_settings
WITH rules AS (
    SELECT case_id, plant, scenario, stage, first_week_inflow, unnest(CASE
        WHEN stage <= 2 THEN {is_early: false, kind: 'week2'}
        WHEN month(case_start) BETWEEN 4 AND 8 THEN
            {is_early: false, kind: if(melt_flag AND start_stage < stage AND stage < end_stage, 'melt', NULL)}
        WHEN month(start_date) = 9 THEN {is_early: false, kind: NULL}
        WHEN month(start_date) = 4 THEN {is_early: true, kind: NULL}
        ELSE {is_early: true, kind: 'melt'} END)
    FROM conditional_inflows JOIN stochastic_plants USING (case_id, plant)
    JOIN case_stages USING (case_id, stage) JOIN melt_season USING (case_id)
    LEFT JOIN case_settings USING (case_id)
), flows AS (
    SELECT case_id, plant, scenario AS read_at, stage, false AS is_early, q FROM conditional_inflows
    UNION ALL SELECT case_id, plant, scenario, stage, true, q FROM early_stage_inflows
)
SELECT case_id, plant, scenario, stage, if(stage = 1, first_week_inflow, q) AS q
FROM (
    SELECT *, coalesce(mapped_scenario, scenario) AS read_at
    FROM rules LEFT JOIN forecast_scenario_map USING (case_id, kind, plant, scenario)
) LEFT JOIN flows USING (case_id, plant, read_at, stage, is_early)
