-- uses: stage_draws
SELECT case_id, stage, simulation, hydro_month,
    (n_scenarios - n_sims + simulation + hydro_year - 2) % n_scenarios + 1 AS scenario,
    (simulation + hydro_year - 2) % n_scenarios + 1 AS scenario_from_first
FROM (SELECT *, unnest(range(1, n_sims + 1))::INT AS simulation FROM stage_draws)
