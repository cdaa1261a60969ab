-- uses: first_lines, overrides, override_days, stage_days
WITH daily AS (
    SELECT case_id, line_name, stage, l.limit_ab AS own_ab, l.limit_ba AS own_ba, l.operative AS own_status,
        coalesce(o.limit_ab, own_ab) AS ab, coalesce(o.limit_ba, own_ba) AS ba,
        coalesce(o.operative, own_status) AS up
    FROM (SELECT *, line_name AS entity FROM first_lines) l
    SEMI JOIN (FROM overrides WHERE sheet = 'line') USING (case_id, entity)
    JOIN stage_days USING (case_id)
    LEFT JOIN (FROM override_days WHERE sheet = 'line' AND in_force) o USING (case_id, entity, cal_date)
)
SELECT case_id, line_name, stage, count(*) FILTER (up)::INT AS up_days,
    coalesce(avg(ab) FILTER (up), 0) AS limit_ab, coalesce(avg(ba) FILTER (up), 0) AS limit_ba,
    up_days >= count(*) - up_days AS operative,
    operative <> own_status OR round(abs(limit_ab - own_ab) + 1e-8, 6) >= 0.05
        OR round(abs(limit_ba - own_ba) + 1e-8, 6) >= 0.05 AS changed
FROM daily GROUP BY case_id, line_name, stage, own_ab, own_ba, own_status
