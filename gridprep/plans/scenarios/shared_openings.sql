-- uses: stage_draws
SELECT s.case_id, s.stage, s.hydro_month, coalesce(d.stage, s.stage) AS draw_stage,
    coalesce(d.draw, s.draw) AS openings
FROM stage_draws s LEFT JOIN stage_draws d ON d.case_id = s.case_id AND d.stage < s.stage
    AND month(d.start_date) = 12 AND month(s.start_date) <= 3 AND s.c >= 1
QUALIFY row_number() OVER (PARTITION BY s.case_id, s.stage ORDER BY d.stage DESC) = 1
