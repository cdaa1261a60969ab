-- uses: bus_hours, stage_days, plant_rows
WITH ids AS (
    SELECT case_id, bus, arg_min(bus_id, seq) AS bus_id FROM buses GROUP BY ALL
), installed AS (
    SELECT case_id, bus, sum(p_max) AS power FROM ids JOIN plant_rows USING (case_id, bus_id)
    WHERE plant_id IS NOT NULL AND coalesce(plant_type NOT IN ('X', 'F', 'R'), true) GROUP BY ALL
)
SELECT case_id, bus, stage, coalesce(power, 0) AS installed_mw, count(*)::INT AS n_hours, max(mw) AS peak_mw,
    count(*) FILTER (mw > coalesce(power, 0))::INT AS hours_short,
    sum(greatest(mw - coalesce(power, 0), 0)) AS import_mwh
FROM bus_hours JOIN stage_days USING (case_id, cal_date) LEFT JOIN installed USING (case_id, bus)
GROUP BY ALL
