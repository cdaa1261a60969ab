-- uses: reservoir_bound_runs, soft_minimums, case_stages, staged_cases, plant_rows, overrides
WITH shown AS (
    SELECT r.case_id, 'reservoir_bounds.dat' AS file_name, plant, stage,
        printf('%7s%8s', printf('%02d', hydro_month), printf('%03d', stage)) AS start, [(vol_min, 7), (vol_max, 7)] AS fields
    FROM reservoir_bound_runs r JOIN case_stages s ON s.case_id = r.case_id AND stage BETWEEN first_stage AND last_stage
    UNION ALL
    SELECT case_id, 'soft_minimums.dat', plant, stage, printf('%8s', printf('%03d', stage)), [(vol_min, 7), (penalty, 4)]
    FROM soft_minimums
), sections AS (
    SELECT case_id, file_name, plant, count(*) FILTER (stage > 0) AS n_rows,
        list(start || array_to_string([
            printf('%11s', coalesce(printf('%.*f', f[2], round(f[1] + sign(f[1]) * 1e-12, f[2]) + 0), 'nan')) FOR f IN fields
        ], '') ORDER BY stage) FILTER (stage > 0) AS texts
    FROM shown GROUP BY case_id, file_name, plant
), places AS (
    SELECT case_id, 'reservoir_bounds.dat' AS file_name, plant, 1 AS part, min(seq) AS seq
    FROM plant_rows WHERE plant_type = 'E' GROUP BY ALL
    UNION ALL
    SELECT case_id, 'soft_minimums.dat', trim(plant, ' '), 1, min(seq) FROM plant_rows WHERE plant_type = 'E' GROUP BY ALL
    UNION ALL
    SELECT case_id, 'soft_minimums.dat', trim(entity, ' '), 2, min(o.seq)
    FROM overrides o JOIN case_stages s USING (case_id) WHERE sheet = 'soft' AND stage = 1
    GROUP BY ALL HAVING max(o.end_date) < min(s.start_date)
), parts AS (
    SELECT case_id, file_name, 0 AS part, 0 AS seq,
        [printf(if(file_name = 'soft_minimums.dat', '%2d ', ' %d '), count(plant))] AS texts
    FROM (FROM staged_cases, (VALUES ('reservoir_bounds.dat'), ('soft_minimums.dat')) files(file_name))
    LEFT JOIN sections USING (case_id, file_name) GROUP BY case_id, file_name
    UNION ALL
    SELECT case_id, file_name, part, seq, list_concat(
        ['''' || plant || '''', printf('%6s', printf(if(file_name = 'soft_minimums.dat', '%02d', '%d'), n_rows))], texts)
    FROM sections JOIN places USING (case_id, file_name, plant)
    QUALIFY row_number() OVER (PARTITION BY case_id, file_name, plant ORDER BY part DESC) = 1
)
SELECT case_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (SELECT case_id, file_name, flatten(list(texts ORDER BY part, seq)) AS lines FROM parts GROUP BY ALL)
