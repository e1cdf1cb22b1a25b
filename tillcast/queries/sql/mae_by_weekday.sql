SELECT merchant_id, split, coalesce(weekday::TEXT, 'total') AS weekday_label,
       count(*) AS evaluated_days, avg(baseline_error) AS baseline_mae, avg(tree_error) AS tree_mae,
       tree_mae - baseline_mae AS mae_difference
FROM scored_days
GROUP BY merchant_id, split, ROLLUP (weekday)
