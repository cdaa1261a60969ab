-- Curve values y at every level x of the plant sheet.
-- uses: plant_rows
WITH points AS (
    SELECT DISTINCT lower(trim(plant, ' ')) AS reservoir,
        unnest([level_ini, level_fin, level_min, level_max]) AS x
    FROM plant_rows
), located AS (
    SELECT *, pow((x - x_shift) / x_scale, x_power) AS u
    FROM points JOIN curve_segments USING (reservoir)
    WHERE x IS NOT NULL AND (lo IS NULL OR if(lo_closed, x >= lo, x > lo))
        AND (hi IS NULL OR if(hi_closed, x <= hi, x < hi))
    QUALIFY row_number() OVER (PARTITION BY reservoir, curve, x ORDER BY segment_id) = 1
)
SELECT reservoir, curve, x,
    least(greatest(list_sum([c * pow(u, i - 1) FOR c, i IN coef]), y_min), y_max) AS y
FROM located WHERE isfinite(y)
