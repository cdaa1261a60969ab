-- uses: stage_calendar
SELECT case_id, 1::BIGINT AS line_no, printf('%8d   ''H''', count(*)) AS line_text
FROM stage_calendar GROUP BY case_id
UNION ALL
SELECT case_id, stage + 1, printf('  %03d  %03d    %03d     %s      %3d    %8.6f    ''%s''',
    hydro_year, hydro_month, stage, if(snowmelt, 'T', 'F'), n_hours, discount + 1e-8, stage_label)
FROM stage_calendar
