SELECT shop_id, order_date,
       count(*) OVER last_7 AS days_7, avg(tree_error) OVER last_7 AS mae_7,
       count(*) OVER last_30 AS days_30, avg(tree_error) OVER last_30 AS mae_30
FROM scored_days
WINDOW last_7 AS (PARTITION BY shop_id ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY shop_id ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING)
