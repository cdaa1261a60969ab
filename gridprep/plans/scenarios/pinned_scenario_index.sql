-- uses: scenario_index, stage_draws
WITH pins AS (
    SELECT case_id, stage, n_sims, n_scenarios, 1 IN (dry_no, median_no, wet_no) AS first_pinned,
        unnest([dry_no, median_no, wet_no]) AS pin
    FROM stage_draws
    WHERE hydro_year >= 2 AND start_date < date_trunc('month', case_start) + INTERVAL 12 MONTH
        AND dry_no <> median_no AND median_no <> wet_no AND wet_no <> dry_no
        AND least(dry_no, median_no, wet_no) >= 1 AND greatest(dry_no, median_no, wet_no) <= n_sims
), runs AS (
    SELECT * EXCLUDE (pin), min(pin) AS a, max(pin) AS b
    FROM (SELECT *, pin - row_number() OVER (PARTITION BY case_id, stage ORDER BY pin) AS run FROM pins)
    GROUP BY ALL
), moves AS (
    SELECT case_id, stage, pin AS simulation, pin AS target, true AS is_pin FROM pins
    UNION ALL
    SELECT case_id, stage, a - 1, if(b + 1 > n_scenarios, if(first_pinned, 2, 1), b + 1), false
    FROM runs WHERE a > 1
    UNION ALL
    SELECT case_id, stage, n_sims, b + 1, false
    FROM runs ANTI JOIN (FROM pins WHERE pin = n_sims) USING (case_id, stage)
    WHERE a = 1 AND n_sims = n_scenarios
)
SELECT case_id, stage, simulation, coalesce(target, scenario) AS scenario, is_pin IS TRUE AS pinned
FROM scenario_index LEFT JOIN moves USING (case_id, stage, simulation)
