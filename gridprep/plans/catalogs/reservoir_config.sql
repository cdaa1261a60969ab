-- uses: plant_rows, plant_curve_values
WITH given AS (
    SELECT case_id, seq, plant_id, plant, unnest([1, 2, 3, 4]) AS k,
        unnest([vol_ini, vol_fin, vol_min, vol_max]) AS volume,
        unnest([level_ini, level_fin, level_min, level_max]) AS level_m
    FROM plant_rows WHERE plant_type = 'E' AND plant_id IS NOT NULL
), filled AS (
    SELECT case_id, seq, plant_id, plant, list(coalesce(volume, y, 0) * 1e6 ORDER BY k) AS m3,
        count(y) FILTER (volume IS NULL)::INT AS n_imputed
    FROM given
    LEFT JOIN plant_curve_values ON reservoir = lower(trim(plant, ' ')) AND curve = 'volume' AND x = level_m
    GROUP BY ALL
)
SELECT case_id, seq, plant_id, plant, pow(10, floor(log10(greatest(m3[4], 1)) + 0.5)) AS scale_factor,
    m3[1] / scale_factor AS vol_ini, m3[2] / scale_factor AS vol_fin,
    m3[3] / scale_factor AS vol_min, m3[4] / scale_factor AS vol_max, n_imputed
FROM filled
