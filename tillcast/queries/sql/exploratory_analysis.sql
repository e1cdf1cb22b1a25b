WITH members AS (
    SELECT shop_id, order_count,
           unnest(['weekday', 'promo', 'month', 'histogram']) AS section,
           unnest([day_of_week::TEXT, promo::TEXT, strftime(order_date, '%Y-%m'),
                   CASE WHEN order_count BETWEEN 30 AND 140
                        THEN least(floor(order_count / 10) * 10, 130)::INT::TEXT
                        END]) AS group_label
    FROM prepared_days
    WHERE split = 'train'
)
SELECT shop_id, section, group_label,
       count(*) AS total_days, count(order_count) AS valid_orders_days,
       coalesce(sum(order_count), 0) AS sum_orders,
       round_even(100 * sum(order_count) / count(order_count), 0) / 100 AS avg_orders
FROM members
WHERE group_label IS NOT NULL
GROUP BY ALL
