-- The clean days of the datasets without a fault.
SELECT shop_id, split, day AS order_date, promo, budget AS planned_ad_spend_pln,
       CASE WHEN NOT invalid THEN orders END AS order_count,
       whole_visits AS visits, revenue AS revenue_pln, invalid::INT AS orders_invalid, day_of_week
FROM kept_rows
JOIN dataset_faults USING (shop_id, split)
JOIN calendar_days ON calendar_date = day
WHERE list_sum(faults) = 0
