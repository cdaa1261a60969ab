-- uses: stage_flows, first_weeks_conditioned, case_blocks
SELECT case_id, plant, block, stage, hydro_month,
    list(if(w.stage IS NULL, f.q, round(w.q + sign(w.q) * 1e-8, 2)) ORDER BY scenario) AS flows
FROM stage_flows f LEFT JOIN first_weeks_conditioned w USING (case_id, plant, scenario, stage)
JOIN case_blocks USING (case_id, stage)
GROUP BY ALL
