-- uses: first_plants
SELECT case_id, plant, 'melt' AS kind, melt_vmin AS vmin, melt_vmax AS vmax, melt_associate AS associate
FROM first_plants
UNION ALL
SELECT case_id, plant, 'week2', week2_vmin, week2_vmax, week2_associate FROM first_plants
