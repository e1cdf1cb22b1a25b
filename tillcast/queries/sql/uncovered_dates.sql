WITH used AS (
    SELECT shop_id, order_date, true AS is_stored FROM daily_orders
    UNION ALL SELECT shop_id, day, false FROM typed_rows WHERE day IS NOT NULL
)
SELECT order_date, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS raw_rows, count(DISTINCT shop_id) AS shops
FROM used
ANTI JOIN calendar_days ON calendar_date = order_date
GROUP BY order_date
