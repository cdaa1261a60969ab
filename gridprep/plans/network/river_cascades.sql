-- uses: plant_rows
WITH RECURSIVE hydro AS (
    SELECT case_id, plant_id, nullif(gen_to, 0) AS gen_to, coalesce(efficiency, 0) AS efficiency
    FROM plant_rows WHERE plant_id IS NOT NULL AND plant_type IN ('E', 'A', 'S', 'R', 'P', 'M')
    QUALIFY row_number() OVER (PARTITION BY case_id, plant_id ORDER BY seq) = 1
), walk AS (
    SELECT case_id, [plant_id] AS visited, gen_to, efficiency AS total FROM hydro
    UNION ALL
    SELECT w.case_id, list_append(visited, plant_id), h.gen_to, total + efficiency
    FROM walk w JOIN hydro h ON h.case_id = w.case_id AND plant_id = w.gen_to
    WHERE NOT list_contains(visited, plant_id)
)
SELECT case_id, visited[1] AS plant_id, visited[-1] AS last_plant_id, len(visited)::INT AS n_plants,
    total AS total_efficiency,
    CASE WHEN gen_to IS NULL THEN 'outlet' WHEN list_contains(visited, gen_to) THEN 'loop' ELSE 'dangling' END
        AS ending
FROM walk QUALIFY n_plants = max(len(visited)) OVER (PARTITION BY case_id, visited[1])
