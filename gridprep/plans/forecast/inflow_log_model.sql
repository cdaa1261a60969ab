-- uses: early_stage_inflows
WITH logs AS (
    SELECT *, ln(greatest(q, 0.01)) AS y FROM early_stage_inflows WHERE q IS NOT NULL
), correlations AS (
    SELECT case_id, plant, k.stage, corr(k.y, f.y) AS r
    FROM logs k JOIN logs f USING (case_id, plant, scenario) WHERE f.stage = 1
    GROUP BY ALL HAVING stddev_samp(k.y) >= 1e-9 AND stddev_samp(f.y) >= 1e-9
)
SELECT case_id, plant, stage, count(*)::INT AS n_scenarios, min(q) AS q_min, max(q) AS q_max, avg(y) AS mu,
    if(stddev_samp(y) >= 1e-9, stddev_samp(y), 1) AS sigma, if(stage = 1, NULL, coalesce(r, 0)) AS rho
FROM logs LEFT JOIN correlations USING (case_id, plant, stage) GROUP BY ALL
