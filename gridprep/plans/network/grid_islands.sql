-- uses: first_lines, line_availability, case_stages
WITH RECURSIVE nodes AS (
    SELECT DISTINCT case_id, stage, bus_id FROM buses JOIN case_stages USING (case_id)
    WHERE bus IS NOT NULL AND bus_id IS NOT NULL
), links AS (
    SELECT case_id, stage, unnest([bus_a, bus_b]) AS reached, unnest([bus_b, bus_a]) AS bus_id
    FROM first_lines l JOIN case_stages USING (case_id)
    LEFT JOIN line_availability a USING (case_id, line_name, stage)
    WHERE coalesce(a.operative, l.operative)
), reach AS (
    SELECT *, bus_id AS reached FROM nodes
    UNION
    SELECT case_id, stage, r.bus_id, l.bus_id
    FROM reach r JOIN (FROM links SEMI JOIN nodes USING (case_id, stage, bus_id)) l USING (case_id, stage, reached)
)
SELECT case_id, stage, bus_id, min(reached) AS island_id, count(*) AS island_size FROM reach GROUP BY ALL
