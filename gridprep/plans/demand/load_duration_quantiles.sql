-- uses: bus_hours
SELECT case_id, bus, year(cal_date)::INT AS cal_year, count(*) AS n_hours, max(mw) AS peak_mw,
    avg(mw) AS mean_mw, quantile_disc(mw, 0.05) AS base_mw, quantile_disc(mw, 0.5) AS median_mw,
    quantile_disc(mw, 0.95) AS high_mw
FROM bus_hours GROUP BY ALL
