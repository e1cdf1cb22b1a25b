SELECT shop_id, unnest(['baseline', 'tree']) AS model, split, count(*) AS evaluated_days,
       round_even(unnest([avg(baseline_error), avg(tree_error)]) * 10000, 0) / 10000 AS mae
FROM scored_days
GROUP BY shop_id, split
