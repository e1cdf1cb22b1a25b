SELECT shop_id, split, count(order_date) AS total_days,
       total_days - count(order_count) AS missing_orders,
       total_days - count(budget) AS missing_budget,
       CASE WHEN total_days <> 84 THEN 'wrong_size'
            WHEN split = 'test' AND missing_orders > 0 THEN 'missing_target' ELSE 'ok' END AS status
FROM (SELECT DISTINCT shop_id, unnest(['validation', 'test']) AS split FROM daily_orders)
LEFT JOIN dated_days USING (shop_id, split)
GROUP BY shop_id, split
