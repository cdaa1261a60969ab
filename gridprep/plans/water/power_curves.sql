-- uses: sheet_rows
SELECT case_id, c[1].txt AS plant,
    (row_number() OVER (PARTITION BY case_id ORDER BY c[1].txt))::INT AS plant_no,
    arg_min(c[2].txt, row_no) AS reservoir, arg_min(c[3].small, row_no) AS n_segments,
    list(c[4].num ORDER BY row_no) AS volumes, list(c[5].num ORDER BY row_no) AS slopes,
    list(c[6].num ORDER BY row_no) AS intercepts
FROM sheet_rows WHERE table_name = 'CENPMAX' AND c[1].txt IS NOT NULL GROUP BY case_id, c[1].txt
