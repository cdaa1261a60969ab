-- uses: flow_rows, staged_cases
SELECT case_id, plant, scenario, week_no, q FROM flow_rows JOIN staged_cases USING (case_id)
WHERE source_no = if(week_no <= 4 * ((month(case_start) + 8) % 12), 2, 1)
