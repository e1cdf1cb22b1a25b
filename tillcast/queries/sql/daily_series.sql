WITH spans AS (
    SELECT shop_id, min(order_date) AS first_date,
           unnest(range(max(order_date) - min(order_date) + 1))::INT AS step
    FROM daily_orders
    GROUP BY shop_id
)
SELECT s.shop_id, first_date + step AS order_date, step + 1 AS day_number, order_count,
       CASE WHEN d.shop_id IS NULL THEN 'absent' WHEN order_count IS NOT NULL THEN 'known'
            WHEN orders_invalid = 1 THEN 'invalid' ELSE 'missing' END AS day_state
FROM spans s
LEFT JOIN daily_orders d ON d.shop_id = s.shop_id AND d.order_date = first_date + step
