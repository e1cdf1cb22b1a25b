WITH members AS (
    SELECT merchant_id, order_count, unnest(['by_promo', 'by_month', 'by_weekday']) AS report,
           unnest([promo::TEXT, order_month, coalesce(day_of_week::TEXT, 'none')]) AS group_label
    FROM dated_days
    LEFT JOIN calendar_days ON calendar_date = order_date
)
SELECT merchant_id, report, group_label, count(*) AS total_days,
       count(order_count) AS valid_orders_days, sum(order_count) AS sum_orders,
       avg(order_count) AS avg_orders
FROM members
GROUP BY ALL
