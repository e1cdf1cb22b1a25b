WITH pairs AS (
    SELECT shop_id, order_date, a.tree_pred AS original, b.tree_pred AS rerun,
           greatest(abs(a.baseline_pred - b.baseline_pred), abs(a.tree_pred - b.tree_pred)) AS gap
    FROM (SELECT * FROM forecast_log WHERE run_name = 'original') a
    FULL JOIN (SELECT * FROM forecast_log WHERE run_name = 'rerun') b USING (shop_id, order_date)
)
SELECT shop_id, count(gap) AS matched_days, count(*) - count(rerun) AS only_original,
       count(*) - count(original) AS only_rerun, count(*) FILTER (gap > 1e-6) AS changed_days,
       max(gap) AS max_abs_diff, avg(abs(order_count - original)) AS original_mae,
       avg(abs(order_count - rerun)) AS rerun_mae,
       only_original + only_rerun + changed_days = 0 AS reproduced
FROM pairs
LEFT JOIN daily_orders USING (shop_id, order_date)
GROUP BY shop_id
