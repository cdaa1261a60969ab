-- uses: hourly_bus_demand
SELECT case_id, bus, cal_date, hour_no, sum(mw) AS mw FROM hourly_bus_demand GROUP BY ALL
