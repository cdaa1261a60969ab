-- uses: complete_lines
SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY seq))::INT AS line_no, line_name,
    round(COLUMNS('limit_..') + sign(COLUMNS('limit_..')) * 1e-8, 1) AS "\0", bus_a, bus_b, kv,
    round(COLUMNS('._ohm') + sign(COLUMNS('._ohm')) * 1e-8, 3) AS "\0", losses, n_segments, operative
FROM complete_lines
