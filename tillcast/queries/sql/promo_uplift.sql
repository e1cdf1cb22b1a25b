SELECT shop_id,
       count(order_count) FILTER (promo = 1) AS promo_days,
       count(order_count) FILTER (promo = 0) AS plain_days,
       avg(order_count) FILTER (promo = 1) AS promo_avg,
       avg(order_count) FILTER (promo = 0) AS plain_avg,
       promo_avg - plain_avg AS difference, promo_avg / nullif(plain_avg, 0) AS ratio,
       100 * difference / nullif(plain_avg, 0) AS uplift_pct
FROM daily_orders
GROUP BY shop_id
