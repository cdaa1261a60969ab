-- uses: long_load_shapes, period_days, day_types
SELECT case_id, period_seq, bus, cal_date, hour_no,
    coalesce(weight_r * 1000 * gwh_r / nullif(sum(weight_r) OVER p, 0), 0) AS mw_r,
    coalesce(weight_l * 1000 * gwh_l / nullif(sum(weight_l) OVER p, 0), 0) AS mw_l,
    coalesce(weight_ld * 1000 * gwh_ld / nullif(sum(weight_ld) OVER p, 0), 0) AS mw_ld,
    mw_r + mw_l + mw_ld AS mw
FROM (SELECT *, month(start_date) AS cal_month FROM period_days)
JOIN day_types USING (case_id, cal_date)
JOIN long_load_shapes USING (case_id, day_type, cal_month)
WINDOW p AS (PARTITION BY case_id, period_seq)
