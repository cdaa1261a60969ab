-- uses: sheet_rows, stage_days
WITH energy AS (
    SELECT case_id, c[1].txt AS plant, c[2].small AS stage, c[3].num AS low, c[4].num AS high
    FROM sheet_rows WHERE table_name = 'ERNC(6)' AND low IS NOT NULL AND high IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, plant, stage ORDER BY row_no DESC) = 1
)
SELECT case_id, plant, stage, cal_date, unnest(range(1, 25))::INT AS hour_no,
    low / (24 * n_days) AS p_min, high / (24 * n_days) AS p_max
FROM energy SEMI JOIN (FROM plants WHERE plant_id IS NOT NULL) USING (case_id, plant)
JOIN stage_days USING (case_id, stage)
