WITH weeks AS (
    SELECT shop_id, week_start, count(order_count) AS days, sum(order_count) AS total
    FROM dated_days
    GROUP BY ALL
)
SELECT shop_id, week_start, coalesce(days, 0) AS actual_days, coalesce(total, 0) AS actual_orders,
       actual_days - declared_days AS days_difference,
       actual_orders - declared_orders AS orders_difference,
       CASE WHEN control_totals.shop_id IS NULL THEN 'undeclared'
            WHEN days IS NULL THEN 'not_stored'
            WHEN days_difference <> 0 OR orders_difference <> 0 THEN 'mismatch'
            WHEN declared_days IS NULL OR declared_orders IS NULL THEN 'incomplete' END AS status
FROM weeks
FULL JOIN control_totals USING (shop_id, week_start)
WHERE status IS NOT NULL
