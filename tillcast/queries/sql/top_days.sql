SELECT merchant_id, (row_number() OVER best)::INT AS place, shop_id, order_date, order_count
FROM daily_orders
WHERE order_count IS NOT NULL
WINDOW best AS (PARTITION BY merchant_id ORDER BY order_count DESC, order_date, shop_id)
QUALIFY place <= 5
