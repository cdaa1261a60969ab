-- uses: typed_cells, sheets_read
WITH unread AS (
    SELECT * FROM typed_cells ANTI JOIN sheets_read USING (case_id, sheet)
), wordy AS (
    SELECT case_id, sheet, row_no FROM unread WHERE txt IS NOT NULL AND row_no BETWEEN 0 AND 9
    GROUP BY ALL HAVING count(*) FILTER (cell_kind = 'text') >= 0.6 * count(*)
), headed AS (
    SELECT *, coalesce(header, 0)::INT AS header_row
    FROM unread
    LEFT JOIN (SELECT case_id, sheet, min(row_no) AS header FROM wordy GROUP BY ALL) USING (case_id, sheet)
), measured AS (
    SELECT case_id, sheet, header_row,
        greatest(count(DISTINCT col_no) FILTER (txt IS NOT NULL AND row_no > header_row), 1)::INT AS n_cols,
        count(DISTINCT row_no) FILTER (txt IS NOT NULL AND row_no > header_row) AS n_rows
    FROM headed GROUP BY ALL
)
SELECT case_id, sheet, replace(trim(sheet, ' '), ' ', '_') AS table_key, header_row, n_cols,
    'A:' || if(n_cols > 702, chr(65 + (n_cols - 703) // 676), '')
        || if(n_cols > 26, chr(65 + ((n_cols - 1) // 26 - 1) % 26), '')
        || chr(65 + (n_cols - 1) % 26) AS col_span,
    n_rows
FROM measured
