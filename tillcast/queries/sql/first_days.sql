SELECT merchant_id,
       (row_number() OVER (PARTITION BY merchant_id ORDER BY order_date, shop_id))::INT AS place,
       shop_id, order_date, promo, order_count, day_of_week, is_weekend
FROM daily_orders
LEFT JOIN calendar_days ON calendar_date = order_date
QUALIFY place <= 10
