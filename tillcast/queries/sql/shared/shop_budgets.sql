-- The median and the largest of each shop's training budgets.
SELECT shop_id, median(budget) AS fill, max(budget) AS train_max FROM training_days GROUP BY ALL
