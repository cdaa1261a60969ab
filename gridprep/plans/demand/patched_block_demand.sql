-- uses: block_demand, sheet_rows
WITH patches AS (
    SELECT case_id, c[2].txt AS bus, c[3].small AS block,
        list([(c[4].txt = 'add')::DOUBLE, c[5].num] ORDER BY row_no) AS steps
    FROM sheet_rows
    WHERE table_name = 'Ajustes' AND c[1].txt = 'demand' AND c[4].txt IN ('set', 'add')
        AND c[5].num IS NOT NULL
    GROUP BY ALL
)
SELECT case_id, bus, block, mw AS mw_before,
    list_reduce(list_concat([[0, mw]], steps), lambda held, step: [0, held[2] * step[1] + step[2]])[2] AS mw,
    coalesce(len(steps), 0)::INT AS n_patches
FROM block_demand LEFT JOIN patches USING (case_id, bus, block)
