SELECT merchant_id, count(*) AS total_rows, count(DISTINCT shop_id) AS shops,
       count(DISTINCT order_date) AS distinct_dates,
       count(*) - count(order_count) AS missing_orders, count(order_count) AS valid_orders,
       count(*) FILTER (order_count < 0) AS negative_orders,
       count(*) FILTER (orders_invalid = 1) AS flagged_orders,
       count(*) - count(planned_ad_spend_pln) AS missing_budget,
       array_to_string(list_sort(list(DISTINCT promo)), ',') AS promo_values
FROM daily_orders
GROUP BY merchant_id
