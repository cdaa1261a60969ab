-- Each cell once, with its text (null if empty) and its readings.
WITH texts AS (
    SELECT DISTINCT case_id, sheet, row_no, col_no, cell_kind,
        if(lower(trim(cell_text, ' ')) IN ('', 'nan'), NULL, cell_text) AS txt
    FROM sheet_cells
), numbers AS (
    SELECT *, if(regexp_full_match(trim(txt, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(txt AS DOUBLE)), try_cast(txt AS DOUBLE), NULL) AS num
    FROM texts
)
SELECT *, try_cast(trunc(num) AS INT) AS small, try_cast(trunc(num) AS BIGINT) AS big,
    if(regexp_full_match(trim(txt, ' '), '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
        try_cast(txt AS TIMESTAMP), NULL) AS moment
FROM numbers
