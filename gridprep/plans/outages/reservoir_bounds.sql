-- uses: plant_rows, overrides, override_days, override_volumes, stage_days
WITH reservoirs AS (
    SELECT case_id, plant AS entity, vol_min, vol_max,
        if(vol_max > 0, pow(10, trunc(log10(vol_max) + 0.5)), 1) AS unit
    FROM plant_rows WHERE plant_type = 'E'
    QUALIFY row_number() OVER (PARTITION BY case_id, plant ORDER BY seq) = 1
)
SELECT case_id, entity AS plant, stage, hydro_month,
    avg(if(in_force, lo.y, vol_min) / unit) AS vol_min, avg(if(in_force, hi.y, vol_max) / unit) AS vol_max
FROM reservoirs SEMI JOIN (FROM overrides WHERE sheet = 'reservoir') USING (case_id, entity)
JOIN stage_days USING (case_id)
LEFT JOIN (FROM override_days WHERE sheet = 'reservoir' AND in_force) USING (case_id, entity, cal_date)
LEFT JOIN override_volumes lo ON lo.reservoir = lower(trim(entity, ' ')) AND lo.x = level_min
LEFT JOIN override_volumes hi ON hi.reservoir = lower(trim(entity, ' ')) AND hi.x = level_max
GROUP BY ALL
