-- uses: early_stage_inflows, inflow_log_model, stochastic_plants
SELECT case_id, plant, scenario, stage, CASE
    WHEN stage = 1 THEN observed_1
    WHEN q IS NULL OR observed_1 IS NULL OR weekly_stats IS NOT TRUE OR (stage = 2 AND week2_forecast) THEN q
    ELSE least(q_max, greatest(q_min, exp(mu
        + if(rho = 0, 0, rho * (ln(greatest(observed_1, 0.01)) - mu_1) * sigma / sigma_1)
        + sqrt(greatest(0, 1 - rho * rho)) * (ln(greatest(q, 0.01)) - mu))))
    END AS q
FROM early_stage_inflows JOIN stochastic_plants USING (case_id, plant)
LEFT JOIN inflow_log_model USING (case_id, plant, stage)
LEFT JOIN (SELECT case_id, plant, mu AS mu_1, sigma AS sigma_1 FROM inflow_log_model WHERE stage = 1)
    USING (case_id, plant)
