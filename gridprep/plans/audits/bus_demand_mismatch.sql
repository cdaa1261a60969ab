-- uses: named_shapes
WITH listed AS (
    SELECT case_id, bus, arg_min_null(bus_id, seq) AS bus_id FROM buses WHERE bus IS NOT NULL GROUP BY ALL
), shaped AS (
    SELECT DISTINCT case_id, bus FROM named_shapes
    WHERE sector = 'R' AND bus IS NOT NULL AND hour_no BETWEEN 1 AND 24
)
SELECT case_id, bus, 'catalog_only' AS side, bus_id FROM listed ANTI JOIN shaped USING (case_id, bus)
UNION ALL
SELECT case_id, bus, 'demand_only', NULL FROM shaped ANTI JOIN listed USING (case_id, bus)
