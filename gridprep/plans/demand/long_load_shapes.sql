-- uses: named_shapes
WITH latest AS (
    SELECT * FROM named_shapes WHERE bus IS NOT NULL AND hour_no BETWEEN 1 AND 24
    QUALIFY row_number() OVER (PARTITION BY case_id, sector, bus, hour_no ORDER BY seq DESC) = 1
), weights AS (
    SELECT * REPLACE (if(isnan(weight), NULL, weight) AS weight)
    FROM latest UNPIVOT INCLUDE NULLS (weight FOR heading IN (COLUMNS('^(lu|tr|sa|do)_')))
)
SELECT case_id, bus, upper(heading[1:2]) AS day_type, heading[4:5]::INT AS cal_month, hour_no,
    r.weight AS weight_r, l.weight AS weight_l, ld.weight AS weight_ld
FROM (FROM weights WHERE sector = 'R') r
LEFT JOIN (FROM weights WHERE sector = 'L') l USING (case_id, bus, hour_no, heading)
LEFT JOIN (FROM weights WHERE sector = 'LD') ld USING (case_id, bus, hour_no, heading)
