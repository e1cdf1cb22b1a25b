WITH expected AS (
    SELECT DISTINCT shop_id, unnest(['train', 'validation', 'test']) AS split FROM raw_daily_orders
)
SELECT shop_id, split, count(order_date) AS total_days, count(order_count) AS valid_orders_days,
       total_days - valid_orders_days AS missing_orders_days, sum(order_count) AS sum_orders,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT day_of_week)::INT AS weekdays_seen,
       CASE WHEN split = 'train' THEN total_days = 252
            ELSE total_days = 84 AND valid_orders_days = 84 END AS as_expected
FROM expected
LEFT JOIN prepared_days USING (shop_id, split)
GROUP BY shop_id, split
