-- uses: outage_sheet_extract, outage_sheets, sheets_read, override_rows
SELECT case_id, sheet, seq, entity AS plant, start_date, end_date, p_min, p_max, 'old' AS edition
FROM override_rows JOIN outage_sheets ON sheet = short_name
ANTI JOIN (SELECT case_id, table_name FROM sheets_read) USING (case_id, table_name)
UNION ALL
SELECT * EXCLUDE (sheet_rank), 'new' FROM outage_sheet_extract
