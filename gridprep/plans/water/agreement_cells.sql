-- The twelve value cells of every parameter, with its length cell.
-- uses: typed_cells, sheets_read
SELECT s.case_id, s.sheet, param_no::INT AS param_no, item, n.small AS n, v.txt, v.num, v.small
FROM (
    SELECT *, unnest(range(1, 13)) AS item
    FROM (SELECT *, unnest(range(1, 53)) AS param_no FROM sheets_read WHERE sheet LIKE 'Convenio_')
) s
LEFT JOIN typed_cells n
    ON n.case_id = s.case_id AND n.sheet = s.sheet AND n.row_no = 3 + param_no AND n.col_no = 4
LEFT JOIN typed_cells v
    ON v.case_id = s.case_id AND v.sheet = s.sheet AND v.row_no = 3 + param_no AND v.col_no = 4 + item
