SELECT case_id, seq AS period_seq, start_date, n_days, if(isnan(COLUMNS('gwh_.*')), NULL, COLUMNS('gwh_.*')) AS "\0",
    start_date + unnest(range(n_days))::INT AS cal_date
FROM energy_targets
WHERE month_label IS NOT NULL AND start_date IS NOT NULL AND n_days >= 1
