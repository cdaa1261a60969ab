-- uses: plant_rows
SELECT case_id, seq, plant_id, trim(plant, ' ') AS plant, plant_type, coalesce(bus_id, 0) AS bus_id,
    coalesce(vol_min, 0) * 1000 AS min_dam3, coalesce(vol_max, 0) * 1000 AS max_dam3,
    coalesce(week2_vmin * 1000, min_dam3) AS week2_min_dam3,
    coalesce(week2_vmax * 1000, max_dam3) AS week2_max_dam3,
    floor(log10(greatest(coalesce(vol_max, 0) * 1e6, 1)) + 0.5)::INT AS scale_exponent,
    coalesce(efficiency, 0) AS efficiency
FROM plant_rows WHERE plant_type IN ('E', 'A') AND plant_id IS NOT NULL
