SELECT * FROM (VALUES
    ('C.Iniciales(1)', 'initial', 1),
    ('Disp. Combustibles(2)', 'fuel', 2),
    ('Limitaciones(3)', 'limit', 3),
    ('Plan de Obras(5)', 'works', 4),
    ('Mantenimiento Mayor(4)', 'major', 5)
) t(table_name, short_name, sheet_rank)
