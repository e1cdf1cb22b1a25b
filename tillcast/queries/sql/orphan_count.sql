SELECT merchant_id, count(*) AS total_rows,
       count(*) - count(calendar_date) AS missing_dates_in_calendar,
       count(DISTINCT shop_id) FILTER (calendar_date IS NULL) AS affected_shops
FROM daily_orders
LEFT JOIN calendar_days ON calendar_date = order_date
GROUP BY merchant_id
