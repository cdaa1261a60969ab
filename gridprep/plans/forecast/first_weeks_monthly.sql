-- uses: flow_series, stochastic_plants, case_stages
SELECT case_id, plant, scenario, stage, [observed_1, observed_2, observed_3, observed_4][stage] AS q
FROM flow_series JOIN stochastic_plants USING (case_id, plant) JOIN case_stages USING (case_id)
WHERE stage <= 4
