-- uses: sheet_rows
SELECT case_id, table_name, row_no, sheet, [cell.txt FOR cell IN c] AS cells FROM sheet_rows
