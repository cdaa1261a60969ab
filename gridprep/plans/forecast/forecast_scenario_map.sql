-- uses: forecast_volumes, forecast_limits, forecast_band_report, flow_series, staged_cases
WITH members AS (
    SELECT case_id, kind, plant, scenario AS target,
        row_number() OVER (PARTITION BY case_id, kind, plant ORDER BY volume_rank) AS member
    FROM forecast_volumes JOIN forecast_limits USING (case_id, kind, plant)
    WHERE vmin <= volume_hm3 AND volume_hm3 <= vmax
), maps AS (
    SELECT case_id, kind, plant, map(list(scenario), list(target)) AS targets
    FROM (
        SELECT *, ceil((2 * volume_rank - 1) * n_in_band / (2 * n_scenarios)) AS member
        FROM forecast_volumes JOIN forecast_band_report USING (case_id, kind, plant)
    ) JOIN members USING (case_id, kind, plant, member)
    GROUP BY ALL
)
SELECT case_id, kind, plant, scenario,
    coalesce(coalesce(targets, borrowed)[scenario], scenario) AS mapped_scenario,
    CASE WHEN targets IS NOT NULL THEN 'own' WHEN borrowed IS NOT NULL THEN 'associate' ELSE 'identity' END
        AS origin
FROM (SELECT *, unnest(['melt', 'week2']) AS kind FROM flow_series SEMI JOIN staged_cases USING (case_id))
LEFT JOIN forecast_limits USING (case_id, kind, plant)
LEFT JOIN maps USING (case_id, kind, plant)
LEFT JOIN (SELECT case_id, kind, plant AS associate, targets AS borrowed FROM maps)
    USING (case_id, kind, associate)
