SELECT shop_id, order_month, count(*) AS promo_days_count, avg(order_count) AS avg_orders
FROM dated_days
WHERE promo = 1 AND order_count IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
