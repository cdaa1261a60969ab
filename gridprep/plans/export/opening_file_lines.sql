-- uses: simulation_openings
SELECT case_id, 1::BIGINT AS line_no,
    printf('%8s%8s', printf('%02d', max(simulation)), printf('%02d', max(stage))) AS line_text
FROM simulation_openings GROUP BY case_id
UNION ALL
SELECT case_id, 1 + row_number() OVER (PARTITION BY case_id ORDER BY simulation, stage),
    printf('%6s%6s%6s', printf('%03d', hydro_month), printf('%03d', stage), printf('%02d', len(openings)))
        || array_to_string([printf('%5s', printf('%02d', item)) FOR item IN openings], '')
FROM simulation_openings
