-- uses: stage_days, period_days, block_hours
SELECT case_id, year(cal_date)::INT AS cal_year, month(cal_date)::INT AS cal_month,
    day(cal_date)::INT AS cal_day, hour_no, block
FROM stage_days SEMI JOIN period_days USING (case_id, cal_date) JOIN block_hours USING (case_id, stage)
