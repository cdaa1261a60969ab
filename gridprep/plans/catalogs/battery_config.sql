-- uses: sheet_rows
WITH moves AS (
    SELECT case_id, c[2].txt AS battery, arg_max_null(c[5].big, row_no) AS new_bus, true AS moved
    FROM sheet_rows
    WHERE table_name = 'Ajustes' AND c[1].txt = 'battery' AND c[4].txt = 'set' AND c[5].num IS NOT NULL
    GROUP BY ALL
)
SELECT case_id, row_no, c[1].big AS battery_id, battery, if(moved, new_bus, c[3].big) AS bus_id,
    coalesce(c[4].num, 0) AS discharge_eff, coalesce(c[5].num, 0) AS cap_min,
    coalesce(c[6].num, 0) AS cap_max, trim(c[7].txt, ' ') AS charger, coalesce(c[8].num, 0) AS charge_eff,
    moved IS TRUE AS patched
FROM (SELECT *, trim(c[2].txt, ' ') AS battery FROM sheet_rows) LEFT JOIN moves USING (case_id, battery)
WHERE table_name = 'Baterias' AND c[1].num IS NOT NULL
