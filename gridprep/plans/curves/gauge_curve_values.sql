-- The segment, value y and slope of every curve at every gauge level.
-- uses: gauge_readings
WITH located AS (
    SELECT *, (x - x_shift) / x_scale AS t, pow(t, x_power) AS u
    FROM gauge_readings JOIN curve_segments USING (reservoir)
    WHERE curve <> 'level' AND x IS NOT NULL AND (lo IS NULL OR if(lo_closed, x >= lo, x > lo))
        AND (hi IS NULL OR if(hi_closed, x <= hi, x < hi))
    QUALIFY row_number() OVER (PARTITION BY reading_id, curve ORDER BY segment_id) = 1
), evaluated AS (
    SELECT *, least(greatest(list_sum([c * pow(u, i - 1) FOR c, i IN coef]), y_min), y_max) AS v,
        list_sum([c * (i - 1) * pow(u, greatest(i - 2, 0)) FOR c, i IN coef])
            * x_power * pow(t, x_power - 1) / x_scale AS d
    FROM located
)
SELECT reading_id, curve, segment_id, if(isfinite(v), v, NULL) AS y, if(isfinite(d), d, NULL) AS slope
FROM evaluated
