SELECT merchant_id, (row_number() OVER worst)::INT AS place, shop_id, order_date,
       weekday AS day_of_week, promo, planned_ad_spend_pln, order_count,
       round_even(tree_pred * 100, 0) / 100 AS tree_pred, tree_abs_error
FROM (SELECT *, round_even(tree_error * 100, 0) / 100 AS tree_abs_error FROM scored_days)
WHERE split = 'validation'
WINDOW worst AS (PARTITION BY merchant_id ORDER BY tree_abs_error DESC, order_date, shop_id)
QUALIFY place <= 5
