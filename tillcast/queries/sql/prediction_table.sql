SELECT shop_id, order_date, split, order_count,
       round_even(baseline_pred * scale, 0) / scale AS baseline_pred,
       round_even(tree_pred * scale, 0) / scale AS tree_pred,
       round_even(baseline_error * scale, 0) / scale AS baseline_abs_error,
       round_even(tree_error * scale, 0) / scale AS tree_abs_error
FROM (SELECT *, if(split = 'test', 10000, 100) AS scale FROM scored_days)
WHERE split <> 'train'
