-- uses: forecast_volumes, forecast_limits
SELECT case_id, kind, plant, count(*)::INT AS n_scenarios,
    count(*) FILTER (vmin <= volume_hm3 AND volume_hm3 <= vmax)::INT AS n_in_band,
    min(volume_hm3) AS lowest_hm3, max(volume_hm3) AS highest_hm3,
    CASE WHEN vmin + vmax IS NULL THEN 'no_limits' WHEN vmax < vmin THEN 'inverted'
        WHEN vmax < lowest_hm3 THEN 'too_low' WHEN vmin > highest_hm3 THEN 'too_high'
        ELSE ['empty', 'single', 'ok'][least(n_in_band, 2) + 1] END AS status
FROM forecast_volumes JOIN forecast_limits USING (case_id, kind, plant)
GROUP BY case_id, kind, plant, vmin, vmax
