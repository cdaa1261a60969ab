-- The registered sheets that each case has, under the first of their names.
WITH registry(table_name, second_name, header_row, first_col, last_col) AS (VALUES
    ('Hidrología', NULL, 0, 1, 3),
    ('Datos', NULL, -1, 16, 17),
    ('Proyectos', NULL, 3, 0, 4),
    ('Baterias', NULL, 5, 0, 10),
    ('Extracciones', NULL, 0, 0, 2),
    ('Rebalse', NULL, 0, 0, 2),
    ('Rendimiento', NULL, 0, 0, 5),
    ('Filtraciones', NULL, 0, 0, 7),
    ('CENPMAX', NULL, 0, 0, 6),
    ('ERNC(6)', NULL, 4, 0, 9),
    ('Ajustes', NULL, 0, 0, 4),
    ('ConvenioA', NULL, 3, 2, 16),
    ('ConvenioB', NULL, 3, 2, 16),
    ('C.Iniciales(1)', NULL, 4, 1, 5),
    ('Disp. Combustibles(2)', 'Disp.Combust.(2)', 4, 1, 5),
    ('Limitaciones(3)', NULL, 4, 1, 5),
    ('Plan de Obras(5)', NULL, 4, 1, 5),
    ('Mantenimiento Mayor(4)', 'Mant.Mayor(4)', 4, 1, 5)
)
SELECT *
FROM (SELECT DISTINCT case_id, sheet FROM sheet_cells) JOIN registry ON sheet IN (table_name, second_name)
QUALIFY row_number() OVER (PARTITION BY case_id, table_name ORDER BY sheet <> table_name) = 1
