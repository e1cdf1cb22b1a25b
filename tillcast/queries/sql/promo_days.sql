SELECT shop_id, order_date, promo FROM daily_orders WHERE promo = 1
