WITH examined AS (
    SELECT *, coalesce(start_date IS NOT NULL AND n_blocks IS NOT NULL AND n_days >= 1, false) AS usable
    FROM stages WHERE stage IS NOT NULL
), found AS (
    SELECT case_id, seq, unnest([
        if(n_blocks IS NULL, 'no_blocks', NULL),
        if(start_date IS NULL OR n_days IS NULL OR n_days < 1, 'no_dates', NULL),
        if(usable AND n_blocks NOT IN (3, 5, 10), 'bad_block_count', NULL),
        if(usable AND NOT list_contains(
            string_split('Ene Feb Mar Abr May Jun Jul Ago Sep Oct Nov Dic', ' '),
            coalesce(month_label, '')), 'bad_label', NULL),
        if(usable AND (end_date IS NULL OR end_date - start_date + 1 <> n_days), 'bad_end', NULL),
        if(usable AND stage <> row_number() OVER w, 'renumbered', NULL),
        if(usable AND start_date > lag(start_date + n_days) OVER w, 'gap', NULL),
        if(usable AND start_date < lag(start_date + n_days) OVER w, 'overlap', NULL)
    ]) AS problem
    FROM examined
    WINDOW w AS (PARTITION BY case_id, usable ORDER BY seq)
)
SELECT *, problem = 'bad_block_count' AS fatal FROM found WHERE problem IS NOT NULL
