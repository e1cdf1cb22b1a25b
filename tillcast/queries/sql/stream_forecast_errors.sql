SELECT merchant_id, window_end, count(*) AS evaluated_days,
       avg(baseline_error) AS baseline_mae, avg(tree_error) AS tree_mae
FROM (SELECT *, order_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end FROM scored_days)
GROUP BY ALL
