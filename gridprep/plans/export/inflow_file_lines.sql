-- uses: block_inflows, staged_cases, case_settings, flow_rows
WITH parts AS (
    SELECT case_id, NULL AS seq, NULL AS plant,
        [printf('%5d', count(DISTINCT plant)) || repeat(' ', 41) || coalesce(n_scenarios, 0)] AS texts
    FROM staged_cases LEFT JOIN case_settings USING (case_id) LEFT JOIN block_inflows USING (case_id)
    GROUP BY case_id, n_scenarios
    UNION ALL
    SELECT case_id, seq, plant, ['''' || plant || '''', printf('%03d', count(*))]
        || list(printf('  %03d     %03d', hydro_month, block)
            || array_to_string([coalesce(printf('%8.2f', q), '     nan') FOR q IN flows], '') ORDER BY block)
    FROM block_inflows
    JOIN (SELECT case_id, plant, min(seq) AS seq FROM flow_rows WHERE source_no = 1 GROUP BY ALL)
        USING (case_id, plant)
    GROUP BY case_id, seq, plant
)
SELECT case_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (SELECT case_id, flatten(list(texts ORDER BY seq NULLS FIRST, plant)) AS lines FROM parts GROUP BY ALL)
