SELECT shop_id, order_date, promo, planned_ad_spend_pln, order_count, day_of_week
FROM daily_orders
LEFT JOIN calendar_days ON calendar_date = order_date
QUALIFY bool_and(calendar_date IS NOT NULL) OVER (PARTITION BY shop_id)
