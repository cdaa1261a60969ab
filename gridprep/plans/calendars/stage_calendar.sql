-- uses: case_stages
WITH counted AS (
    SELECT *,
        count(*) FILTER (month(start_date) <> previous_month)
            OVER (PARTITION BY case_id ORDER BY stage) AS k,
        coalesce(min(stage) FILTER (month(start_date) <> month(case_start)) OVER c - 1, count(*) OVER c)
            AS n
    FROM case_stages
    WINDOW c AS (PARTITION BY case_id)
)
SELECT case_id, stage, start_date, hydro_year, hydro_month,
    stage >= 3 AND month(start_date) IN (10, 11, 12, 1, 2, 3) AS snowmelt,
    24 * n_days AS n_hours, pow(1.1, k / 12) AS discount, n_blocks || ' Bloques' AS stage_label,
    (((4 * month(case_start) - n + stage - 1) % 48 + 48) % 48 + 1)::INT AS week_no
FROM counted
