-- Every override on each distinct stage day that it covers.
-- uses: overrides, stage_days
SELECT *, seq = max(seq) OVER (PARTITION BY case_id, sheet, entity, cal_date) AS in_force
FROM overrides JOIN (SELECT DISTINCT case_id, cal_date FROM stage_days) USING (case_id)
WHERE cal_date BETWEEN start_date AND end_date
