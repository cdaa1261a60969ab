-- uses: extraction_limits, spill_rules, efficiency_segments, seepage_curves, power_curves, staged_cases
WITH curves AS (
    SELECT 'seepage_curves.dat' AS file_name, * FROM seepage_curves
    UNION ALL BY NAME
    SELECT 'power_curves.dat' AS file_name, * FROM power_curves
), numbers AS (
    -- The fewest decimals that read back as the same number.
    SELECT x, list_filter([printf('%.*f', d::INT, x + 0) FOR d IN range(40)], lambda text: text::DOUBLE = x)[1] AS spelt
    FROM (
        SELECT max_flow AS x FROM extraction_limits UNION SELECT unnest([volume, spill_cost]) FROM spill_rules
        UNION SELECT mean_eff FROM efficiency_segments UNION SELECT mean_seepage FROM seepage_curves
    )
), entries AS (
    SELECT case_id, 'extraction_limits.dat' AS file_name, row_no, plant, [
        '''' || coalesce(plant, 'nan') || '''' || repeat(' ', 25),
        coalesce(spelt, 'nan'),
        '''' || coalesce(downstream, 'nan') || ''''] AS texts
    FROM extraction_limits LEFT JOIN numbers ON x = max_flow
    UNION ALL
    SELECT case_id, 'spill_rules.dat', row_no, plant,
        ['''' || coalesce(plant, 'nan') || '''', coalesce(v.spelt, 'nan'), coalesce(c.spelt, 'nan')]
    FROM spill_rules LEFT JOIN numbers v ON v.x = volume LEFT JOIN numbers c ON c.x = spill_cost
    UNION ALL
    SELECT case_id, 'efficiency_segments.dat', row_no, plant, [
        '''' || coalesce(plant, 'nan') || '''', '''' || coalesce(plant, 'nan') || '''', coalesce(spelt, 'nan'), '1',
        '     1    ' || array_to_string([
            printf('%*s', f[2], coalesce(printf('%.*f', f[3], round(f[1] + sign(f[1]) * 1e-12, f[3]) + 0), 'nan'))
            FOR f IN [(volume, 8, 6), (slope, 14, 8), (intercept, 13, 8)]
        ], '') || replace(printf('%9s', coalesce(printf('%.1E', scale_factor + 0), 'NAN')), '+', '')]
    FROM efficiency_segments LEFT JOIN numbers ON x = mean_eff
    UNION ALL
    SELECT case_id, file_name, 0, plant, flatten([
        [
            '''' || plant || '''     ',
            if(segment_nos IS NULL, '''' || coalesce(reservoir, 'nan') || '''', coalesce(spelt, 'nan')) || repeat(' ', 9),
            coalesce(n_segments::VARCHAR, 'nan')
        ],
        [
            if(segment_nos IS NULL, '', printf('%6s     ', coalesce(segment_nos[i]::VARCHAR, 'nan'))) || array_to_string([
                printf(f[2], coalesce(printf('%.*f', f[3], round(f[1] + sign(f[1]) * 1e-12, f[3]) + 0), 'nan'))
                FOR f IN [(volumes[i], '%-9s', 1), (slopes[i], '%15s', 9), (intercepts[i], '%15s', 9)]
            ], '')
            FOR i IN range(1, len(volumes) + 1)
        ],
        if(segment_nos IS NULL, [], ['''' || coalesce(downstream, 'nan') || ''''])
    ])
    FROM curves LEFT JOIN numbers ON x = mean_seepage
), files AS (
    SELECT case_id, file_name, list_concat(
        [if(file_name = 'efficiency_segments.dat', count(DISTINCT [plant]), count(*))::VARCHAR],
        flatten(list(texts ORDER BY row_no, plant))) AS lines
    FROM entries JOIN staged_cases USING (case_id) GROUP BY case_id, file_name
)
SELECT case_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM files
