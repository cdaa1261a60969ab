-- uses: gauge_readings, gauge_curve_values
SELECT reading_id, y AS volume_hm3, slope
FROM gauge_readings LEFT JOIN (FROM gauge_curve_values WHERE curve = 'volume') USING (reading_id)
WHERE x IS NOT NULL
