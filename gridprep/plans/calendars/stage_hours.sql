-- uses: stage_days, block_hours
WITH holidays AS (SELECT DISTINCT case_id, holiday AS cal_date, true AS is_holiday FROM energy_targets)
SELECT case_id, stage, cal_date, hour_no,
    if(is_holiday, 'DO', ['LU', 'TR', 'TR', 'TR', 'TR', 'SA', 'DO'][isodow(cal_date)]) AS day_type,
    local_block, block, d.label_month AS hydro_month,
    (24 * (dayofyear(cal_date) - 1) + hour_no)::INT AS hour_of_year,
    (year(cal_date) - year(min(cal_date) OVER c) + 1)::INT AS year_no,
    (cal_date - min(cal_date) OVER c + 1)::INT AS day_no
FROM stage_days d JOIN block_hours USING (case_id, stage) LEFT JOIN holidays USING (case_id, cal_date)
WINDOW c AS (PARTITION BY case_id)
