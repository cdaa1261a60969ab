-- The plant sheet with NaN as null.
WITH labels AS (
    SELECT case_id, seq, plant_id, plant, plant_type, bus_id, gen_to, spill_to, future_cost, stochastic,
        weekly_stats, independent, melt_forecast, melt_month, melt_associate, week2_forecast, week2_associate
    FROM plants
), numbers AS (
    SELECT if(isnan(COLUMNS(*)), NULL, COLUMNS(*)) AS "\0"
    FROM (
        SELECT case_id, seq, unit_cost, efficiency, first_week_inflow,
            COLUMNS('(observed_.|_ini|_fin|min|max)$')
        FROM plants
    )
)
SELECT * FROM labels JOIN numbers USING (case_id, seq)
