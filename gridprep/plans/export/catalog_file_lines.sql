-- uses: block_catalog, bus_list, line_config, battery_config, staged_cases
WITH entries AS (
    SELECT case_id, 'block_catalog.dat' AS file_name, block AS place,
        [printf('%7s%7s%9s%7s%7s    ''%s''', printf('%03d', block_index), printf('%03d', stage), printf('%03d', n_hours),
            printf('%03d', hydro_year), printf('%03d', coalesce(hydro_month, 0)), block_label)] AS texts
    FROM block_catalog
    UNION ALL
    SELECT case_id, 'bus_list.dat', bus_no, [printf('%8d       ''', bus_no) || bus || ''''] FROM bus_list
    UNION ALL
    SELECT case_id, 'line_config.dat', line_no,
        ['''' || line_name || '''' || repeat(' ', 46 - length(line_name))
            || printf('%10.1f%11.1f%9d%9d%10.1f%8.3f%8.3f%7s%12d%13s', limit_ab + 0, limit_ba + 0, bus_a, bus_b,
                round(kv + sign(kv) * 1e-8, 1) + 0, r_ohm + 0, x_ohm + 0, if(losses, 'T', 'F'), n_segments,
                if(operative, 'T', 'F'))]
    FROM line_config
    UNION ALL
    SELECT case_id, 'battery_config.dat', row_no, [
        battery_id || '     ' || coalesce(battery, 'nan'),
        '          1',
        '     ' || coalesce(charger, 'nan') || printf('     %.2f', round(charge_eff + sign(charge_eff) * 1e-8, 2) + 0),
        printf('%d     %.2f     %.1f     %.1f', coalesce(bus_id, 0), round(discharge_eff + sign(discharge_eff) * 1e-8, 2) + 0,
            round(cap_min + sign(cap_min) * 1e-8, 1) + 0, round(cap_max + sign(cap_max) * 1e-8, 1) + 0)]
    FROM battery_config
), headings(file_name, pattern) AS (
    VALUES ('block_catalog.dat', '%8d'), ('bus_list.dat', '     %d'), ('battery_config.dat', '%d          1'),
        ('line_config.dat', '%12d          T             ''M''         1000.d0')
), files AS (
    SELECT case_id, file_name,
        list_concat([printf(pattern, count(place))], flatten(list(texts ORDER BY place))) AS lines
    FROM (FROM staged_cases, headings) LEFT JOIN entries USING (case_id, file_name) GROUP BY case_id, file_name, pattern
)
SELECT case_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM files
