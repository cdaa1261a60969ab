-- uses: simulation_openings, shared_openings, scenario_index, stage_draws
SELECT case_id, simulation, stage,
    if(stage <= 4, [if(month(start_date) BETWEEN 4 AND 9, 1, scenario)], openings) AS openings
FROM simulation_openings JOIN scenario_index USING (case_id, stage, simulation)
JOIN stage_draws USING (case_id, stage)
UNION ALL
SELECT case_id, 0, stage, CASE WHEN stage <= 4 THEN [1]
    WHEN stage = 5 AND month(start_date) = 1 AND previous_month = 1 THEN draw ELSE openings END
FROM shared_openings JOIN stage_draws USING (case_id, stage)
