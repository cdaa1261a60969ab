-- uses: override_rows
SELECT * FROM override_rows
WHERE entity IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND CASE sheet
    WHEN 'cost' THEN unit_cost
    WHEN 'reservoir' THEN level_min + level_max
    WHEN 'soft' THEN level_min + unit_cost
    WHEN 'line' THEN limit_ab + limit_ba + operative::INT
    ELSE 0 END IS NOT NULL
