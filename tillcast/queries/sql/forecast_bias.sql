SELECT merchant_id, promo, count(*) AS evaluated_days,
       count(*) FILTER (tree_pred < order_count) AS under_days,
       sum(greatest(order_count - tree_pred, 0)) AS under_orders,
       count(*) FILTER (tree_pred > order_count) AS over_days,
       sum(greatest(tree_pred - order_count, 0)) AS over_orders,
       avg(tree_pred - order_count) AS mean_error
FROM scored_days
GROUP BY merchant_id, promo
