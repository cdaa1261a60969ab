-- uses: scenario_index, stage_draws
SELECT case_id, simulation, stage, hydro_month,
    if(month(start_date) BETWEEN 4 AND 9, draw, [scenario FOR item IN draw]) AS openings
FROM scenario_index JOIN stage_draws USING (case_id, stage, hydro_month)
