SELECT merchant_id, count(order_count) AS valid_orders_days, sum(order_count) AS sum_orders,
       avg(order_count) AS avg_orders, median(order_count) AS median_orders
FROM daily_orders
GROUP BY merchant_id
