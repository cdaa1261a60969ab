-- uses: block_demand, stage_days, period_days
WITH targets AS (
    SELECT case_id, stage,
        coalesce(sum((coalesce(gwh_r, 0) + coalesce(gwh_l, 0) + coalesce(gwh_ld, 0)) / p.n_days), 0)
            AS target_gwh,
        count(*) FILTER (period_seq IS NULL)::INT AS uncovered_days
    FROM stage_days LEFT JOIN period_days p USING (case_id, cal_date) GROUP BY ALL
)
SELECT case_id, stage, target_gwh, coalesce(sum(base_mw * n_hours / 1000), 0) AS demand_gwh,
    coalesce(sum(project_mw * n_hours / 1000), 0) AS project_gwh, uncovered_days,
    demand_gwh / nullif(target_gwh, 0) AS ratio
FROM targets LEFT JOIN block_demand USING (case_id, stage) GROUP BY case_id, stage, target_gwh, uncovered_days
