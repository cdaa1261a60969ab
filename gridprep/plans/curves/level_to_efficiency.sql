-- uses: gauge_readings, gauge_curve_values
SELECT reading_id, y AS efficiency
FROM gauge_readings LEFT JOIN (FROM gauge_curve_values WHERE curve = 'efficiency') USING (reading_id)
WHERE x IS NOT NULL
