SELECT DISTINCT d.edition, shop_id, order_date, order_count,
       if(day IS NULL, 'no_calendar_row', 'null_weekday') AS reason
FROM days_by_edition d
LEFT JOIN edition_rows e ON e.edition = d.edition AND day = order_date
WHERE weekday IS NULL
