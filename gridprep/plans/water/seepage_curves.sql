-- uses: sheet_rows
WITH known AS (
    SELECT case_id, plant, arg_min(plant_id, seq) AS plant_id FROM plants
    WHERE plant_id IS NOT NULL AND coalesce(plant_type, '') <> 'X' GROUP BY ALL
), curves AS (
    SELECT case_id, c[1].txt AS plant, arg_min(c[2].txt, row_no) AS downstream,
        arg_min(c[3].num, row_no) AS mean_seepage, arg_min(c[4].small, row_no) AS n_segments,
        list(c[5].small ORDER BY row_no) AS segment_nos, list(c[6].num ORDER BY row_no) AS volumes,
        list(c[7].num ORDER BY row_no) AS slopes, list(c[8].num ORDER BY row_no) AS intercepts,
        list(c[8].num - c[7].num * c[6].num ORDER BY row_no) AS offsets
    FROM sheet_rows WHERE table_name = 'Filtraciones' GROUP BY ALL
)
SELECT c.case_id, c.plant, k.plant_id, downstream, d.plant_id AS downstream_id,
    c.* EXCLUDE (case_id, plant, downstream)
FROM curves c JOIN known k USING (case_id, plant)
LEFT JOIN known d ON d.case_id = c.case_id AND d.plant = downstream
