-- The days with a known count and an issued forecast.
SELECT *,
       abs(order_count - baseline_pred) AS baseline_error,
       abs(order_count - tree_pred) AS tree_error
FROM dated_days
JOIN forecast_log USING (shop_id, order_date)
WHERE run_name = 'original' AND order_count IS NOT NULL
