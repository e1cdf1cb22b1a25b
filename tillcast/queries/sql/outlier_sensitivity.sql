WITH known AS (
    SELECT shop_id, order_count AS n,
           nullif(order_count, max(order_count) OVER (PARTITION BY shop_id)) AS rest
    FROM daily_orders
    WHERE order_count IS NOT NULL
)
SELECT shop_id, unnest(['min', 'max', 'mean', 'median']) AS metric,
       unnest([min(n), max(n), avg(n), median(n)]) AS with_all,
       unnest([min(rest), max(rest), avg(rest), median(rest)]) AS without_largest
FROM known
GROUP BY shop_id
