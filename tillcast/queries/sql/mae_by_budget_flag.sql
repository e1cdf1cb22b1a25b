SELECT split,
       CASE WHEN train_max IS NULL THEN 'no_history' WHEN budget IS NULL THEN 'imputed'
            WHEN budget > train_max THEN 'extrapolated' ELSE 'in_range' END AS flag,
       count(*) AS evaluated_days, avg(baseline_error) AS baseline_mae, avg(tree_error) AS tree_mae
FROM scored_days
LEFT JOIN shop_budgets USING (shop_id)
WHERE split <> 'train'
GROUP BY ALL
