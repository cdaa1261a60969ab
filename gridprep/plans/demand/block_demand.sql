-- uses: hourly_bus_demand, stage_days, block_hours, sheet_rows, named_shapes
WITH base AS (
    SELECT case_id, bus, block, stage, h.label_month, n_hours, round(avg(mw) + 1e-12, 2) AS base_mw
    FROM hourly_bus_demand JOIN stage_days USING (case_id, cal_date)
    JOIN block_hours h USING (case_id, stage, hour_no)
    GROUP BY ALL
), projects AS (
    SELECT case_id, c[3].txt AS bus, stage, sum(c[4].num / (24 * n_days)) AS added
    FROM sheet_rows JOIN stage_days USING (case_id) JOIN block_hours USING (case_id, stage)
    WHERE table_name = 'Proyectos' AND cal_date + to_hours(hour_no - 1) >= c[1].moment
        AND cal_date + to_hours(hour_no - 1) < c[2].moment
    GROUP BY ALL
), first_seen AS (
    SELECT case_id, bus, min(seq) AS seq FROM named_shapes WHERE sector = 'R' GROUP BY ALL
)
SELECT case_id, bus, block, stage, label_month AS hydro_month, n_hours,
    (dense_rank() OVER (PARTITION BY case_id ORDER BY seq))::INT AS bus_rank,
    base_mw, coalesce(added, 0) AS project_mw, base_mw + project_mw AS mw
FROM base JOIN first_seen USING (case_id, bus) LEFT JOIN projects USING (case_id, bus, stage)
