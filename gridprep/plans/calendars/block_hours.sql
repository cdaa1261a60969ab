-- Each hour of the day with its block, per stage.
-- uses: case_stages
WITH layouts(n_blocks, widths) AS (
    VALUES (3, [8, 10, 6]), (5, [3, 3, 5, 9, 4]), (10, [2, 4, 2, 2, 2, 3, 2, 2, 2, 3])
), bands AS (
    SELECT n_blocks, k::INT AS local_block, widths[k] AS width, list_sum(widths[1:k]) AS last_hour
    FROM layouts, range(1, n_blocks + 1) t(k)
)
SELECT case_id, stage, label_month, local_block, first_block + local_block - 1 AS block,
    width * n_days AS n_hours, (last_hour - unnest(range(width)))::INT AS hour_no
FROM case_stages JOIN bands USING (n_blocks)
