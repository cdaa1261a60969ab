-- uses: series_days, flow_rows
WITH means AS (
    SELECT case_id, plant, scenario, stage, hydro_month, if(count(q) = count(*), avg(q), NULL) AS mean
    FROM series_days LEFT JOIN flow_rows USING (case_id, plant, scenario, source_no, week_no) GROUP BY ALL
), given AS (
    SELECT case_id, plant, scenario, week_no AS stage, q AS explicit
    FROM flow_rows WHERE source_no = 0 AND week_no <= 4
)
SELECT case_id, plant, scenario, stage, hydro_month,
    round(coalesce(explicit, mean) + sign(coalesce(explicit, mean)) * 1e-8, 2) + 0 AS q
FROM means LEFT JOIN given USING (case_id, plant, scenario, stage)
