-- Volumes y at every level x of the dated overrides.
-- uses: override_rows
WITH points AS (
    SELECT DISTINCT lower(trim(entity, ' ')) AS reservoir, unnest([level_min, level_max]) AS x
    FROM override_rows
), located AS (
    SELECT *, pow((x - x_shift) / x_scale, x_power) AS u
    FROM points JOIN curve_segments USING (reservoir)
    WHERE curve = 'volume' AND x IS NOT NULL AND (lo IS NULL OR if(lo_closed, x >= lo, x > lo))
        AND (hi IS NULL OR if(hi_closed, x <= hi, x < hi))
    QUALIFY row_number() OVER (PARTITION BY reservoir, x ORDER BY segment_id) = 1
)
SELECT reservoir, x, least(greatest(list_sum([c * pow(u, i - 1) FOR c, i IN coef]), y_min), y_max) AS y
FROM located WHERE isfinite(y)
