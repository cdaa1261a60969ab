SELECT * FROM grid_lines
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS('limit|kv|ohm'))
