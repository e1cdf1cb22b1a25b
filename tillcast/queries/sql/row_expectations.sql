SELECT check_id, expected_value,
       CASE field_name WHEN 'row_count' THEN (merchant_id IS NOT NULL)::INT WHEN 'promo' THEN promo
            WHEN 'order_count' THEN order_count WHEN 'orders_invalid' THEN orders_invalid
       END AS actual_value,
       CASE WHEN field_name IS NULL
                 OR field_name NOT IN ('row_count', 'promo', 'order_count', 'orders_invalid')
                THEN 'unknown_field'
            WHEN merchant_id IS NULL AND field_name <> 'row_count' THEN 'no_row'
            WHEN actual_value IS NOT DISTINCT FROM expected_value THEN 'pass'
            ELSE 'fail' END AS status
FROM spot_checks
LEFT JOIN daily_orders USING (shop_id, order_date)
