-- uses: flow_rows
SELECT case_id, source_no, plant, count(*) AS n_rows, count(*) - count(q) AS n_null,
    count(DISTINCT scenario) AS n_scenarios, min(q) AS q_min, max(q) AS q_max, avg(q) AS q_mean
FROM flow_rows GROUP BY ALL
