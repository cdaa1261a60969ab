-- uses: agreement_cells
WITH items AS (
    SELECT *, param_no IN (1, 2, 3, 4, 25, 35, 47, 6, 44, 46, 27, 51) AS is_text,
        if(param_no IN (5, 31, 33, 41, 43, 49), small, num) AS value,
        item <= if(param_no IN (6, 44, 46, 27, 51, 24, 28, 29, 30, 32, 36, 37, 40, 42, 45, 52), n, 1)
            AND (param_no IN (27, 51) OR if(is_text, txt IS NOT NULL, value IS NOT NULL)) AS used
    FROM agreement_cells WHERE sheet = 'ConvenioB'
)
SELECT case_id, param_no,
    if(is_text, coalesce(list(txt ORDER BY item) FILTER (used), []), NULL) AS texts,
    if(is_text, NULL, coalesce(list(value ORDER BY item) FILTER (used), [])) AS numbers
FROM items GROUP BY case_id, param_no, is_text
