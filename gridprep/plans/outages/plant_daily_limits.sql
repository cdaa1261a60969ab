-- uses: plant_rows, override_days, outage_sheets, stage_days
WITH generators AS (
    SELECT *, plant AS entity FROM plant_rows
    WHERE plant_id IS NOT NULL AND plant IS NOT NULL AND coalesce(plant_type NOT IN ('X', 'F', 'R'), true)
    QUALIFY row_number() OVER (PARTITION BY case_id, plant ORDER BY seq) = 1
), winners AS (
    SELECT * FROM override_days JOIN outage_sheets ON sheet = short_name
    QUALIFY row_number() OVER (PARTITION BY case_id, entity, cal_date ORDER BY sheet_rank DESC, seq DESC) = 1
)
SELECT case_id, plant, cal_date, coalesce(w.p_min, g.p_min) AS p_min, coalesce(w.p_max, g.p_max) AS p_max,
    sheet, w.seq AS outage_seq
FROM generators g JOIN (SELECT DISTINCT case_id, cal_date FROM stage_days) USING (case_id)
LEFT JOIN winners w USING (case_id, entity, cal_date)
