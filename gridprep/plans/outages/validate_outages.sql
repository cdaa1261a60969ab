-- uses: override_rows, first_plants, staged_cases, outage_sheets
SELECT o.case_id, sheet, o.seq, [reason FOR reason IN [
        if(entity IS NULL OR start_date IS NULL OR end_date IS NULL, 'incomplete', NULL),
        if(entity IS NOT NULL AND p.seq IS NULL, 'unknown_plant', NULL),
        if(end_date < case_start, 'expired', NULL),
        if(start_date > end_date, 'inverted', NULL),
        if(round(o.p_min, 8) > round(p.p_max, 8) OR round(o.p_max, 8) > round(p.p_max, 8),
            'above_nominal', NULL),
        if(o.p_min > o.p_max, 'min_above_max', NULL)
    ] IF reason IS NOT NULL] AS reasons,
    len(reasons) = 0 AS valid
FROM override_rows o JOIN staged_cases USING (case_id) JOIN outage_sheets ON sheet = short_name
LEFT JOIN first_plants p ON p.case_id = o.case_id AND plant = entity
