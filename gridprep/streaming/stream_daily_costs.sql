-- uses: override_days
SELECT case_id, entity AS plant, cal_date, seq AS override_seq, unit_cost
FROM override_days WHERE sheet = 'cost' AND in_force
