-- uses: plant_rows
SELECT * FROM plant_rows WHERE stochastic
QUALIFY row_number() OVER (PARTITION BY case_id, plant ORDER BY seq) = 1
