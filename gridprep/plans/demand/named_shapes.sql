SELECT * REPLACE (
    last_value(if(trim(bus, ' ') = '', NULL, bus) IGNORE NULLS)
        OVER (PARTITION BY case_id, sector ORDER BY seq) AS bus)
FROM load_shapes
