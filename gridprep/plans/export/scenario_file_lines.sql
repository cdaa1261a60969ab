-- uses: scenario_index, shared_openings, case_stages
SELECT case_id, 'scenario_index.dat' AS file_name, 1::BIGINT AS line_no,
    printf('%8s%8s', printf('%02d', max(simulation)), printf('%02d', max(stage))) AS line_text
FROM scenario_index GROUP BY case_id
UNION ALL
SELECT case_id, 'scenario_index.dat', 1 + stage, printf('%6s%6s', printf('%03d', s.hydro_month), printf('%03d', stage))
    || string_agg(printf('%5s', printf('%02d', scenario)), '' ORDER BY simulation)
FROM scenario_index JOIN case_stages s USING (case_id, stage) GROUP BY case_id, stage, s.hydro_month
UNION ALL
SELECT case_id, 'shared_openings.dat', 1, printf('%8s', printf('%02d', count(*))) FROM shared_openings GROUP BY case_id
UNION ALL
SELECT case_id, 'shared_openings.dat', 1 + stage,
    printf('%6s%6s%6s', printf('%03d', hydro_month), printf('%03d', stage), printf('%02d', len(openings)))
        || array_to_string([printf('%5s', printf('%02d', item)) FOR item IN openings], '')
FROM shared_openings
