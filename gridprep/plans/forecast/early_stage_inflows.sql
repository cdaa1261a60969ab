-- uses: series_days, spliced_flows
SELECT case_id, plant, scenario, stage, if(count(q) = count(*), avg(q), NULL) AS q
FROM series_days LEFT JOIN spliced_flows USING (case_id, plant, scenario, week_no)
WHERE stage <= 4 GROUP BY ALL
