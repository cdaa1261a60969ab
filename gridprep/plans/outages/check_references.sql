-- uses: complete_lines
WITH used AS (
    SELECT case_id, origin, sheet, entity, count(*) AS n_rows, min(seq) AS first_seq,
        CASE WHEN sheet = 'line' THEN 1 WHEN sheet IN ('reservoir', 'soft') THEN 2 ELSE 3 END AS kind
    FROM (
        SELECT *, 'date_overrides' AS origin FROM date_overrides
        UNION ALL BY NAME SELECT *, 'block_ranges' AS origin FROM block_ranges
    )
    WHERE entity IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT case_id, 1 AS kind, line_name AS entity, seq FROM complete_lines
    UNION ALL SELECT case_id, 2, plant, seq FROM plants WHERE plant_type = 'E'
    UNION ALL SELECT case_id, 3, plant, seq FROM plants
)
SELECT case_id, origin, sheet, entity, n_rows, first_seq, count(seq) AS n_matches, min(seq) AS catalog_seq,
    ['unknown', 'known', 'ambiguous'][least(count(seq), 2) + 1] AS status
FROM used LEFT JOIN entries USING (case_id, kind, entity) GROUP BY ALL
