-- uses: first_plants, overrides
WITH dated AS (
    SELECT * FROM stages WHERE stage IS NOT NULL AND start_date IS NOT NULL AND n_days >= 1
), numbered AS (
    SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY seq))::INT AS stage, start_date, n_days
    FROM dated WHERE case_id NOT IN (SELECT case_id FROM dated WHERE n_blocks NOT IN (3, 5, 10))
), plant_days AS (
    SELECT case_id, plant, stage, ((month(start_date) + 8) % 12 + 1)::INT AS hydro_month,
        coalesce(unit_cost, 0) AS nominal, start_date + unnest(range(n_days))::INT AS cal_date
    FROM first_plants JOIN numbered USING (case_id) WHERE plant_type IN ('T', 'F')
), daily AS (
    SELECT d.*, coalesce(arg_max(unit_cost, seq), any_value(nominal)) AS day_cost,
        bool_or(round(unit_cost + sign(unit_cost) * 1e-8, 2) <> round(nominal + sign(nominal) * 1e-8, 2))
            AS differs
    FROM plant_days d LEFT JOIN overrides o ON o.case_id = d.case_id AND entity = plant AND sheet = 'cost'
        AND cal_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT case_id, plant, stage, hydro_month, avg(day_cost) AS unit_cost
FROM daily GROUP BY ALL HAVING bool_or(differs)
