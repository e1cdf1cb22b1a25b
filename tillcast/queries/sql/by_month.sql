SELECT merchant_id, order_month, count(*) AS total_days, count(order_count) AS valid_orders_days,
       sum(order_count) AS sum_orders, avg(order_count) AS avg_orders
FROM dated_days
GROUP BY ALL
