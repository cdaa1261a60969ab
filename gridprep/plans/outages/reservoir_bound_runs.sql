-- uses: reservoir_bounds
WITH RECURSIVE walk AS (
    SELECT case_id, plant, stage, stage AS first_stage, vol_min, vol_max FROM reservoir_bounds WHERE stage = 1
    UNION ALL
    SELECT case_id, plant, stage, if(same, first_stage, stage),
        if(same, held_min, vol_min), if(same, held_max, vol_max)
    FROM (
        SELECT b.*, first_stage, w.vol_min AS held_min, w.vol_max AS held_max,
            abs(b.vol_min - w.vol_min) < 5e-8 AND abs(b.vol_max - w.vol_max) < 5e-8 AS same
        FROM walk w JOIN reservoir_bounds b
            ON b.case_id = w.case_id AND b.plant = w.plant AND b.stage = w.stage + 1
    )
)
SELECT case_id, plant, first_stage, max(stage) AS last_stage, vol_min, vol_max FROM walk GROUP BY ALL
