-- uses: plant_rows, overrides, override_days, override_volumes, stage_days
WITH reservoirs AS (
    SELECT case_id, trim(plant, ' ') AS name, vol_min AS own,
        if(vol_max > 0, pow(10, trunc(log10(vol_max) + 0.5)), 1) AS unit
    FROM plant_rows WHERE plant_type = 'E'
    QUALIFY row_number() OVER (PARTITION BY case_id, name ORDER BY seq) = 1
), named AS (
    SELECT case_id, trim(entity, ' ') AS name FROM overrides WHERE sheet = 'soft'
), winners AS (
    SELECT *, trim(entity, ' ') AS name FROM override_days WHERE sheet = 'soft'
    QUALIFY row_number() OVER (PARTITION BY case_id, name, cal_date ORDER BY seq DESC) = 1
), means AS (
    SELECT case_id, name AS plant, stage, own / unit AS nominal,
        avg(if(seq IS NULL, own, y) / unit) AS vol_min, avg(coalesce(unit_cost, 0)) AS penalty
    FROM reservoirs SEMI JOIN named USING (case_id, name) JOIN stage_days USING (case_id)
    LEFT JOIN winners USING (case_id, name, cal_date)
    LEFT JOIN override_volumes ON reservoir = lower(name) AND x = level_min
    GROUP BY ALL
)
SELECT case_id, plant, coalesce(stage, 0) AS stage, vol_min, penalty
FROM (SELECT DISTINCT case_id, plant FROM means)
LEFT JOIN (FROM means WHERE coalesce(abs(vol_min - nominal) >= 5e-8, true)) USING (case_id, plant)
