-- uses: staged_cases, case_blocks
WITH known AS (
    SELECT case_id, trim(plant, ' ') AS plant FROM plants SEMI JOIN staged_cases USING (case_id)
    WHERE plant_id IS NOT NULL AND plant_type IN ('E', 'S', 'R', 'P', 'M', 'T', 'BAT')
), ranges AS (
    SELECT *, trim(entity, ' ') AS plant,
        first_block <= lag(first_block) OVER (PARTITION BY case_id, plant ORDER BY seq) AS again
    FROM block_ranges
    WHERE sheet = 'plant' AND first_block IS NOT NULL AND last_block IS NOT NULL
        AND regexp_matches(plant, '^[-_a-zA-Z]')
), passes AS (
    SELECT *, (1 + count(*) FILTER (again) OVER (PARTITION BY case_id, plant ORDER BY seq))::INT AS pass_no
    FROM ranges SEMI JOIN known USING (case_id, plant)
)
SELECT case_id, seq, block, plant, pass_no, if(stage IS NULL, 1, label_month) AS hydro_month,
    round(printf('%.15g', coalesce(if(isnan(COLUMNS('^p_m..')), NULL, COLUMNS('^p_m..')), 0))
        ::DECIMAL(38, 20), 2)::DOUBLE AS "\0"
FROM (SELECT *, unnest(range(first_block, last_block + 1))::INT AS block FROM passes)
LEFT JOIN case_blocks USING (case_id, block)
