-- The stages of the cases that are not rejected.
WITH usable AS (
    SELECT * FROM stages
    WHERE stage IS NOT NULL AND start_date IS NOT NULL AND n_blocks IS NOT NULL AND n_days >= 1
), numbered AS (
    SELECT case_id, start_date, n_days, n_blocks, month_label,
        (row_number() OVER w)::INT AS stage,
        lag(month(start_date)) OVER w AS previous_month,
        first_value(start_date) OVER w AS case_start,
        (sum(n_blocks) OVER w - n_blocks + 1)::INT AS first_block
    FROM usable
    WHERE case_id NOT IN (SELECT case_id FROM usable WHERE n_blocks NOT IN (3, 5, 10))
    WINDOW w AS (PARTITION BY case_id ORDER BY seq)
)
SELECT *, ((month(start_date) + 8) % 12 + 1)::INT AS hydro_month,
    list_position(string_split('Abr May Jun Jul Ago Sep Oct Nov Dic Ene Feb Mar', ' '), month_label)
        AS label_month,
    (1 + count(*) FILTER (month(start_date) = 4 AND previous_month <> 4)
        OVER (PARTITION BY case_id ORDER BY stage))::INT AS hydro_year
FROM numbered
