SELECT merchant_id, coalesce(order_month, 'total') AS order_month,
       count(*) AS total_days, count(order_count) AS valid_orders_days,
       sum(order_count) AS sum_orders, avg(order_count) AS avg_orders,
       total_days - valid_orders_days AS missing_days, min(order_count) AS min_orders,
       first(order_date ORDER BY order_count, order_date)
           FILTER (order_count IS NOT NULL) AS min_date,
       max(order_count) AS max_orders,
       first(order_date ORDER BY order_count DESC, order_date)
           FILTER (order_count IS NOT NULL) AS max_date
FROM dated_days
GROUP BY merchant_id, ROLLUP (order_month)
