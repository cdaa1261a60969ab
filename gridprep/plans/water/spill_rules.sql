-- uses: sheet_rows
SELECT case_id, row_no, c[1].txt AS plant, c[2].num AS volume, c[3].num AS spill_cost
FROM sheet_rows WHERE table_name = 'Rebalse'
