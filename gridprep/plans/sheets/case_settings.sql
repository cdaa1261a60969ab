-- uses: sheet_rows
WITH numbers AS (
    SELECT case_id,
        any_value(c[3].small) FILTER (row_no = 1) AS n_sims,
        any_value(c[3].small) FILTER (row_no = 3) AS n_scenarios,
        any_value(c[3].small) FILTER (row_no = 4) AS dry_no,
        any_value(c[3].small) FILTER (row_no = 5) AS median_no,
        any_value(c[3].small) FILTER (row_no = 6) AS wet_no
    FROM sheet_rows WHERE table_name = 'Hidrología' GROUP BY ALL
), raised AS (
    SELECT case_id, c[1].txt AS label FROM sheet_rows WHERE table_name = 'Datos'
    QUALIFY row_number() OVER (PARTITION BY case_id, c[1].txt ORDER BY row_no) = 1
        AND (c[2].txt = 'TRUE' OR c[2].num <> 0)
)
SELECT *,
    case_id IN (SELECT case_id FROM raised WHERE label = 'Flag Pronóstico Deshielo') AS melt_flag,
    case_id IN (SELECT case_id FROM raised WHERE label = 'Flag Pronóstico 2s') AS week2_flag,
    coalesce(1 <= n_sims AND n_sims <= n_scenarios, false) AS usable
FROM (SELECT DISTINCT case_id FROM sheet_cells) LEFT JOIN numbers USING (case_id)
