-- uses: gauge_readings, level_to_volume
SELECT reservoir, read_at::DATE AS cal_date, count(*) AS n_readings, min(v) AS min_hm3, max(v) AS max_hm3,
    last(v ORDER BY read_at, reading_id) AS last_hm3
FROM (
    SELECT *, coalesce(measured, volume_hm3) AS v FROM gauge_readings LEFT JOIN level_to_volume USING (reading_id)
)
WHERE reservoir IS NOT NULL AND read_at IS NOT NULL AND v IS NOT NULL GROUP BY ALL
