-- uses: flow_series, stage_days, flow_weeks
SELECT case_id, plant, scenario, stage, hydro_month, case_start, cal_date, week_no,
    least(hydro_year, 3) AS source_no
FROM flow_series JOIN stage_days USING (case_id) JOIN flow_weeks ON month_day = strftime(cal_date, '%m-%d')
