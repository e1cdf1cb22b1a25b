SELECT shop_id, if(order_date < DATE '2024-12-02', 'validation', 'test') AS split,
       count(order_count + tree_pred) AS evaluated_days,
       count(*) - count(tree_pred) AS days_without_forecast,
       count(*) - count(order_count) AS forecasts_without_count,
       100 * evaluated_days / nullif(count(order_count), 0) AS coverage_pct
FROM (SELECT * FROM daily_orders WHERE order_count IS NOT NULL)
FULL JOIN (SELECT * FROM forecast_log WHERE run_name = 'original') USING (shop_id, order_date)
WHERE order_date >= DATE '2024-09-09'
GROUP BY shop_id, split
