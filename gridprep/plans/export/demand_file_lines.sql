-- uses: block_demand, staged_cases
WITH parts AS (
    SELECT case_id, [0] AS place, [count(bus)::VARCHAR] AS texts
    FROM staged_cases LEFT JOIN buses USING (case_id) GROUP BY case_id
    UNION ALL
    SELECT case_id, [1, bus_rank], ['''' || bus || '''', (max(max(block)) OVER (PARTITION BY case_id))::VARCHAR]
        || list(printf('%5s%7s%10.2f', printf('%02d', coalesce(hydro_month, 0)), printf('%03d', block),
            round(mw + sign(mw) * 1e-8, 2) + 0) ORDER BY block)
    FROM block_demand GROUP BY case_id, bus, bus_rank
    UNION ALL
    SELECT case_id, [2, min(seq)], ['''' || bus || '''', ' 0 ']
    FROM buses SEMI JOIN staged_cases USING (case_id) ANTI JOIN block_demand USING (case_id, bus)
    WHERE bus IS NOT NULL GROUP BY case_id, bus
)
SELECT case_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (SELECT case_id, flatten(list(texts ORDER BY place)) AS lines FROM parts GROUP BY ALL)
