SELECT shop_id, count(*) AS total_rows, count(order_count) AS known_orders_count,
       count(*) FILTER (order_count IS NULL) AS missing_orders_count, avg(order_count) AS avg_orders
FROM daily_orders
GROUP BY shop_id
