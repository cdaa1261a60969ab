-- uses: sheet_rows, first_plants
SELECT r.case_id, row_no, c[1].txt AS plant, c[2].num AS mean_eff, c[3].num AS volume, c[4].num AS slope,
    c[5].num AS intercept, c[6].num AS scale_factor, plant_id, efficiency AS nominal_eff
FROM sheet_rows r LEFT JOIN first_plants p ON p.case_id = r.case_id AND p.plant = c[1].txt
WHERE table_name = 'Rendimiento'
