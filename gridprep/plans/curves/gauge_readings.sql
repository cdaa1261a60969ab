SELECT DISTINCT reading_id, lower(trim(reservoir, ' ')) AS reservoir, read_at,
    if(isnan(level_m), NULL, level_m) AS x, if(isnan(volume_hm3), NULL, volume_hm3) AS measured
FROM reservoir_readings
