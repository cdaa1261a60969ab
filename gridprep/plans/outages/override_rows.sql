-- The dated overrides with NaN as null.
SELECT case_id, sheet, seq, entity, start_date, end_date, operative,
    if(isnan(COLUMNS('^(unit|level|limit|p)_.*')), NULL, COLUMNS('^(unit|level|limit|p)_.*')) AS "\0"
FROM date_overrides
