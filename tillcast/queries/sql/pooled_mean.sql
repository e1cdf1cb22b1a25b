WITH members AS (
    SELECT merchant_id, order_count, unnest(['shop', 'promo', 'month', 'weekday']) AS grouped_by,
           unnest([shop_id::TEXT, promo::TEXT, order_month, weekday::TEXT]) AS label
    FROM dated_days
    WHERE order_count IS NOT NULL
), totals AS (
    SELECT merchant_id, grouped_by, label, count(*) AS days, sum(order_count) AS total
    FROM members
    GROUP BY ALL
)
SELECT merchant_id, grouped_by, count(*) AS group_count, sum(days)::BIGINT AS valid_orders_days,
       sum(total) AS sum_orders, sum(total) / sum(days) AS pooled_mean,
       avg(total / days) AS mean_of_means
FROM totals
GROUP BY ALL
