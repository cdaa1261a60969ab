-- uses: agreement_cells
WITH items AS (
    SELECT *, param_no IN (1, 25, 26, 28, 29, 31, 32, 3) AS is_text,
        item <= if(param_no IN (1, 25, 26, 28, 29, 31, 32, 2, 5, 24, 46, 4, 34, 40, 42, 48), 1, n) AS used,
        CASE WHEN param_no = 46 THEN n WHEN param_no IN (2, 5, 24, 11) THEN small ELSE num END AS value
    FROM agreement_cells WHERE sheet = 'ConvenioA' AND param_no <= 48 AND param_no NOT IN (41, 43, 45, 47)
)
SELECT case_id, param_no,
    if(is_text, coalesce(list(coalesce(txt, '') ORDER BY item) FILTER (used), []), NULL) AS texts,
    if(is_text, NULL, coalesce(list(coalesce(value, 0) ORDER BY item) FILTER (used), [])) AS numbers
FROM items GROUP BY case_id, param_no, is_text
