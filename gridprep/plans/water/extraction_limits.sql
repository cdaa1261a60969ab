-- uses: sheet_rows
SELECT case_id, row_no, c[1].txt AS plant, c[2].num AS max_flow, c[3].txt AS downstream
FROM sheet_rows WHERE table_name = 'Extracciones'
