-- uses: plant_rows, plant_curve_values
WITH classes(plant_type, plant_class, class_no) AS (VALUES
    ('E', 'reservoir', 1), ('S', 'series', 2), ('R', 'series', 2), ('P', 'run_of_river', 3),
    ('M', 'run_of_river', 3), ('T', 'thermal', 4), ('BAT', 'battery', 5), ('F', 'shortage', 6)
), filled AS (
    SELECT p.* REPLACE (
            if(class_no = 1, coalesce(efficiency, y, 0), efficiency) AS efficiency,
            if(class_no >= 4, coalesce(spill_min, 0), spill_min) AS spill_min,
            if(class_no >= 4, coalesce(spill_max, 0), spill_max) AS spill_max),
        plant_class, class_no
    FROM plant_rows p JOIN classes USING (plant_type)
    LEFT JOIN plant_curve_values
        ON reservoir = lower(trim(plant, ' ')) AND curve = 'efficiency' AND x = level_ini
    WHERE plant_id IS NOT NULL
)
SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY class_no, seq))::INT AS plant_no,
    plant_id, plant, plant_class, coalesce(bus_id, 0) AS bus_id,
    if(bus_id > 1, 1, coalesce(bus_id, 0)) AS single_bus_id,
    coalesce(gen_to, 0) AS gen_to, coalesce(spill_to, 0) AS spill_to,
    future_cost IS TRUE AS future_cost, independent IS TRUE AS independent,
    coalesce(round(unit_cost + sign(unit_cost) * 1e-8, 1), 0) AS unit_cost,
    round(efficiency + sign(efficiency) * 1e-8, 3) AS efficiency,
    coalesce(round(first_week_inflow + sign(first_week_inflow) * 1e-8, 1), 0) AS first_week_inflow,
    coalesce(round(COLUMNS('^p_m..') + sign(COLUMNS('^p_m..')) * 1e-8, 1), 0) AS "\0",
    round(COLUMNS('spill_m..') + sign(COLUMNS('spill_m..')) * 1e-8, 1) AS "\0"
FROM filled
