-- uses: first_plants, staged_cases, stage_days, case_settings, flow_series, flow_weeks, spliced_flows
WITH span_days AS (
    SELECT case_id, 'melt' AS kind, plant, unnest(generate_series(date_trunc('month', melt_month),
        make_date(year(melt_month + INTERVAL 9 MONTH), 3, 31), INTERVAL 1 DAY))::DATE AS cal_date
    FROM first_plants JOIN staged_cases USING (case_id)
    WHERE melt_forecast AND month(case_start) IN (8, 9, 10, 11, 12, 1, 2, 3)
    UNION ALL
    SELECT case_id, 'week2', plant, cal_date
    FROM first_plants JOIN case_settings USING (case_id) JOIN stage_days USING (case_id)
    WHERE week2_flag AND week2_forecast AND stage = 2
), volumes AS (
    SELECT case_id, kind, plant, scenario, round(sum(q) * 0.0864 + sign(sum(q)) * 1e-8, 6) AS volume_hm3
    FROM span_days JOIN flow_weeks ON month_day = strftime(cal_date, '%m-%d')
    JOIN flow_series USING (case_id, plant)
    LEFT JOIN spliced_flows USING (case_id, plant, scenario, week_no)
    GROUP BY ALL HAVING count(q) = count(*)
)
SELECT *,
    (row_number() OVER (PARTITION BY case_id, kind, plant ORDER BY volume_hm3 DESC, scenario))::INT
        AS volume_rank,
    (2 * volume_rank - 1) / (2 * count(*) OVER (PARTITION BY case_id, kind, plant)) AS exceedance
FROM volumes
