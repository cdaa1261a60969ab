-- uses: line_outage_blocks, staged_cases, first_lines
WITH shown AS (
    SELECT case_id, line_name, block, origin, if(operative, 'T', 'F') AS status,
        coalesce(printf('%.1f', round(COLUMNS('limit_..') + sign(COLUMNS('limit_..')) * 1e-8, 1) + 0), 'nan')
            AS "\0"
    FROM line_outage_blocks
), parts AS (
    SELECT case_id, 0 AS part, NULL AS seq, NULL AS name, [printf(' %d ', count(DISTINCT line_name))] AS texts
    FROM staged_cases LEFT JOIN shown USING (case_id) GROUP BY case_id
    UNION ALL
    SELECT case_id, 1, seq, line_name, list_concat(
        ['''' || line_name || '''', printf('%6s', printf('%02d', count(origin)))],
        list(printf('%6s%18s%11s%10s', printf('%03d', block), s.limit_ab, s.limit_ba, status) ORDER BY block)
            FILTER (origin IS NOT NULL))
    FROM shown s LEFT JOIN first_lines USING (case_id, line_name) GROUP BY case_id, seq, line_name
)
SELECT case_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (SELECT case_id, flatten(list(texts ORDER BY part, seq NULLS LAST, name)) AS lines FROM parts GROUP BY ALL)
