SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY seq))::INT AS bus_no, bus_id, bus
FROM buses WHERE bus_id IS NOT NULL AND bus IS NOT NULL
