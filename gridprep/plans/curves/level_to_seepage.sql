-- uses: gauge_readings, gauge_curve_values
SELECT reading_id, segment_id, y AS seepage
FROM gauge_readings LEFT JOIN (FROM gauge_curve_values WHERE curve = 'seepage') USING (reading_id)
WHERE x IS NOT NULL
