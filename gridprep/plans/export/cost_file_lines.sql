-- uses: stage_costs, staged_cases, first_plants
WITH parts AS (
    SELECT case_id, NULL AS seq, [printf(' %d ', count(DISTINCT plant))] AS texts
    FROM staged_cases LEFT JOIN stage_costs USING (case_id) GROUP BY case_id
    UNION ALL
    SELECT case_id, seq, ['''' || plant || '''', printf('%6s', printf('%02d', count(*)))]
        || list(printf('%5s%8s%10s', printf('%02d', hydro_month), printf('%03d', stage),
            printf('%05.1f', round(c.unit_cost + sign(c.unit_cost) * 1e-8, 1) + 0)) ORDER BY stage)
    FROM stage_costs c SEMI JOIN staged_cases USING (case_id) JOIN first_plants USING (case_id, plant)
    GROUP BY case_id, seq, plant
)
SELECT case_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (SELECT case_id, flatten(list(texts ORDER BY seq NULLS FIRST)) AS lines FROM parts GROUP BY ALL)
