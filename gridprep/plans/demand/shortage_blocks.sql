-- uses: shortage_units, bus_hours, stage_days, block_hours, case_blocks
WITH names AS (
    SELECT case_id, bus_id, arg_min(bus, seq) AS bus FROM buses WHERE bus IS NOT NULL GROUP BY ALL
), means AS (
    SELECT case_id, bus, block, avg(mw) AS mw
    FROM bus_hours JOIN stage_days USING (case_id, cal_date)
    JOIN block_hours USING (case_id, stage, hour_no)
    GROUP BY ALL
), shares AS (
    SELECT *, coalesce(mw, 0) * CASE right(plant, 2)
        WHEN '_1' THEN 0.05 WHEN '_2' THEN 0.05 WHEN '_3' THEN 0.1 WHEN '_4' THEN 0.8 ELSE 1 END AS x
    FROM shortage_units JOIN names USING (case_id, bus_id) JOIN case_blocks USING (case_id)
    LEFT JOIN means USING (case_id, bus, block)
)
SELECT case_id, plant, block, label_month AS hydro_month, 0::DOUBLE AS p_min,
    round(x + sign(x) * 1e-8, 2) + 0 AS p_max
FROM shares
