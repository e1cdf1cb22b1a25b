-- Every delivered calendar row with its cells read.
SELECT edition, d.day, w.number AS weekday, e.number AS weekend
FROM raw_calendar
JOIN cell_meanings d ON d.cell = coalesce(calendar_date, '')
JOIN cell_meanings w ON w.cell = coalesce(day_of_week, '')
JOIN cell_meanings e ON e.cell = coalesce(is_weekend, '')
