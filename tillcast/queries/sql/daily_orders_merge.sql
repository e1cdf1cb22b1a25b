WITH delivered AS (
    SELECT * EXCLUDE (split, day_of_week)
    FROM prepared_days
    WHERE visits IS NOT NULL AND revenue_pln IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id, order_date ORDER BY split) = 1
)
SELECT *, 'updated' AS outcome FROM delivered SEMI JOIN daily_orders USING (shop_id, order_date)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN daily_orders USING (shop_id, order_date)
UNION ALL
SELECT * EXCLUDE (merchant_id), 'kept'
FROM daily_orders ANTI JOIN delivered USING (shop_id, order_date)
