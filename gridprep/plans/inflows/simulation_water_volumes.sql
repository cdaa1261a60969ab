-- uses: scenario_index, case_stages, flow_series, stage_flows
WITH totals AS (
    SELECT case_id, hydro_year, simulation, coalesce(sum(q * n_days * 0.0864), 0) AS v,
        count(plant) - count(q) AS n_missing
    FROM scenario_index JOIN case_stages USING (case_id, stage)
    LEFT JOIN (SELECT DISTINCT case_id, plant FROM flow_series) USING (case_id)
    LEFT JOIN stage_flows USING (case_id, plant, stage, scenario)
    GROUP BY ALL
)
SELECT case_id, hydro_year, simulation, round(v + sign(v) * 1e-8, 6) AS volume_hm3, n_missing,
    (row_number() OVER (PARTITION BY case_id, hydro_year ORDER BY volume_hm3 DESC, simulation))::INT
        AS wet_rank
FROM totals
