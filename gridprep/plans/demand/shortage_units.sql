SELECT case_id, plant, seq, bus_id FROM plants
WHERE plant_type = 'F' AND plant_id IS NOT NULL AND plant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_id, plant ORDER BY seq) = 1
