-- uses: plant_outage_blocks, shortage_blocks, shortage_units, staged_cases
WITH sections AS (
    SELECT case_id, plant,
        [0] || [CASE ch WHEN '_' THEN -1 WHEN '-' THEN 2000000 ELSE unicode(ch) END
            FOR ch IN string_split(upper(plant), '')] AS place,
        list(printf('%7s%9s        1%9.2f%9.2f', printf('%02d', coalesce(hydro_month, 0)),
            printf('%03d', block), p_min, p_max) ORDER BY pass_no, block, seq) AS texts
    FROM plant_outage_blocks GROUP BY case_id, plant
    UNION ALL
    SELECT case_id, plant, [1, seq],
        list(printf('%5s%9s        1%9.1f', printf('%02d', coalesce(hydro_month, 0)), printf('%03d', block), p_min)
            || if(total > 0, printf('%9.2f', p_max), printf('%9.1f', round(p_max + sign(p_max) * 1e-8, 1) + 0))
            ORDER BY block)
    FROM (SELECT *, sum(p_max::DECIMAL(18, 2)) OVER (PARTITION BY case_id, plant) AS total FROM shortage_blocks)
    JOIN shortage_units USING (case_id, plant)
    GROUP BY case_id, plant, seq
), files AS (
    SELECT case_id, list_concat([printf(' %d ', count(plant))], flatten(list(
        ['''' || plant || '''', printf('%6s%19s', printf('%02d', len(texts)), '01')] || texts
        ORDER BY place, plant))) AS lines
    FROM staged_cases LEFT JOIN sections USING (case_id) GROUP BY case_id
)
SELECT case_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM files
