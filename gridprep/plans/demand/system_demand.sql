-- uses: hourly_bus_demand, stage_days, period_days, block_hours
SELECT case_id, stage, cal_date, hour_no, block, coalesce(sum(mw), 0) AS mw
FROM stage_days SEMI JOIN period_days USING (case_id, cal_date)
JOIN block_hours USING (case_id, stage)
LEFT JOIN hourly_bus_demand USING (case_id, cal_date, hour_no)
GROUP BY ALL
