SELECT DISTINCT * REPLACE (if(isnan(q), NULL, q) AS q) FROM inflows WHERE plant IS NOT NULL
