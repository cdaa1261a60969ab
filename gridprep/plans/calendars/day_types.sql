-- The type of every day in a period.
-- uses: period_days
SELECT case_id, cal_date,
    CASE WHEN isodow(cal_date) = 7 OR EXISTS (
            SELECT 1 FROM energy_targets t WHERE t.case_id = d.case_id AND t.holiday = d.cal_date)
        THEN 'DO' WHEN isodow(cal_date) = 1 THEN 'LU' WHEN isodow(cal_date) = 6 THEN 'SA' ELSE 'TR'
    END AS day_type
FROM (SELECT DISTINCT case_id, cal_date FROM period_days) d
