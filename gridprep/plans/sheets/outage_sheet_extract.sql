-- uses: sheet_rows, typed_cells, outage_sheets
WITH headers AS (
    SELECT case_id, sheet, col_no, replace(replace(upper(txt), 'Í', 'I'), 'Á', 'A') AS h,
        CASE WHEN h IN ('CENTRAL', 'CENTRALES') THEN 1
            WHEN h IN ('INICIAL', 'FEC_INI') OR contains(h, 'INICIO') THEN 2
            WHEN contains(h, 'FIN') THEN 3
            WHEN contains(h, 'MINIMA') OR contains(h, 'P_MIN') THEN 4
            WHEN contains(h, 'MAXIMA') OR contains(h, 'P_MAX') OR contains(h, 'P_DISP') THEN 5
        END AS field
    FROM typed_cells WHERE row_no = 4 AND col_no BETWEEN 1 AND 5
), places AS (
    SELECT case_id, sheet, [
        min(col_no) FILTER (field = 1), min(col_no) FILTER (field = 2), min(col_no) FILTER (field = 3),
        min(col_no) FILTER (field = 4), min(col_no) FILTER (field = 5)] AS place
    FROM headers GROUP BY ALL
)
SELECT case_id, short_name AS sheet, row_no AS seq, sheet_rank, c[place[1]].txt AS plant,
    c[place[2]].moment::DATE AS start_date, c[place[3]].moment::DATE AS end_date,
    c[place[4]].num AS p_min, c[place[5]].num AS p_max
FROM sheet_rows JOIN outage_sheets USING (table_name) JOIN places USING (case_id, sheet)
WHERE plant IS NOT NULL
