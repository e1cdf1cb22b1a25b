SELECT shop_id, order_date, weekday AS day_of_week, promo, planned_ad_spend_pln, order_count
FROM training_days
