-- The flow week of every day of the year, named like '02-29'.
WITH days AS (SELECT DATE '2000-01-01' + range::INT AS d FROM range(366))
SELECT strftime(d, '%m-%d') AS month_day, (4 * ((month(d) + 8) % 12) + 1 + len([e FOR e IN
    CASE day(last_day(d)) WHEN 30 THEN [7, 15, 22] WHEN 31 THEN [7, 15, 23] ELSE [7, 14, 21] END
    IF e < day(d)]))::INT AS week_no
FROM days
