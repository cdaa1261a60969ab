-- uses: stage_flows, case_blocks
SELECT case_id, plant, block, stage, hydro_month, list(q ORDER BY scenario) AS flows
FROM stage_flows JOIN case_blocks USING (case_id, stage) GROUP BY ALL
