-- Registered rows; c[1] is the leftmost registered cell, with its readings.
-- uses: sheets_read, typed_cells
WITH filled AS (
    SELECT DISTINCT case_id, table_name, sheet, row_no, first_col, last_col
    FROM sheets_read JOIN typed_cells USING (case_id, sheet)
    WHERE row_no > header_row AND col_no BETWEEN first_col AND last_col AND txt IS NOT NULL
)
SELECT case_id, table_name, sheet, row_no,
    list(struct_pack(txt, num, small, big, moment) ORDER BY col_no) AS c
FROM (SELECT *, unnest(range(first_col, last_col + 1)) AS col_no FROM filled)
LEFT JOIN typed_cells USING (case_id, sheet, row_no, col_no)
GROUP BY ALL
