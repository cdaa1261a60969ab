-- uses: series_days, flow_rows
SELECT case_id, plant, stage, cal_date, week_no, source_no, list(q ORDER BY scenario) AS flows
FROM series_days LEFT JOIN flow_rows USING (case_id, plant, scenario, source_no, week_no) GROUP BY ALL
