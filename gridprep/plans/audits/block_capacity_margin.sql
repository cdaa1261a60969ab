-- uses: block_demand, plant_daily_limits, stage_days
WITH daily AS (
    SELECT case_id, stage, cal_date, coalesce(sum(p_max), 0) AS capacity
    FROM stage_days LEFT JOIN plant_daily_limits USING (case_id, cal_date) GROUP BY ALL
), demand AS (
    SELECT case_id, block, stage, sum(mw) AS demand_mw FROM block_demand GROUP BY ALL
)
SELECT case_id, block, stage, demand_mw, avg(capacity) AS mean_capacity_mw,
    min(capacity) AS least_capacity_mw, if(demand_mw > 0, least_capacity_mw / demand_mw, NULL) AS cover
FROM demand JOIN daily USING (case_id, stage) GROUP BY case_id, block, stage, demand_mw
