-- uses: typed_cells
SELECT case_id, sheet, count(txt) AS n_cells, count(DISTINCT row_no) FILTER (txt IS NOT NULL) AS n_rows,
    count(num) AS n_numbers, count(*) - count(txt) AS n_empty,
    max(row_no) FILTER (txt IS NOT NULL) AS last_row, max(col_no) FILTER (txt IS NOT NULL) AS last_col
FROM typed_cells GROUP BY ALL
