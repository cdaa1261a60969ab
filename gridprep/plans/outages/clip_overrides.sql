-- uses: stage_days
WITH horizons AS (SELECT case_id, min(cal_date) AS lo, max(cal_date) AS hi FROM stage_days GROUP BY ALL)
SELECT case_id, sheet, seq, entity,
    greatest(o.start_date, lo) AS start_date, least(o.end_date, hi) AS end_date,
    (24 * (least(o.end_date, hi) - greatest(o.start_date, lo) + 1))::INT AS n_hours,
    o.start_date < lo OR o.end_date > hi AS clipped
FROM date_overrides o JOIN horizons USING (case_id)
WHERE entity IS NOT NULL AND o.start_date <= o.end_date AND o.start_date <= hi AND o.end_date >= lo
