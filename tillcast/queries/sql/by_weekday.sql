SELECT merchant_id, day_of_week,
       ['poniedziałek', 'wtorek', 'środa', 'czwartek', 'piątek', 'sobota',
        'niedziela'][day_of_week + 1] AS weekday_name,
       count(*) AS total_days, count(order_count) AS valid_orders_days,
       sum(order_count) AS sum_orders,
       (200 * sum_orders::HUGEINT + valid_orders_days) // (2 * valid_orders_days) / 100
           AS avg_orders
FROM daily_orders
LEFT JOIN calendar_days ON calendar_date = order_date
GROUP BY merchant_id, day_of_week
