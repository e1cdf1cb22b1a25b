WITH days AS (
    SELECT shop_id, order_count, if(order_count IS NULL, NULL, budget) AS budget, weekday
    FROM dated_days
    WHERE split = 'train'
)
SELECT shop_id, count(*) AS total_train_rows, count(order_count) AS valid_train_rows,
       count(budget) AS budget_non_null, valid_train_rows - budget_non_null AS budget_nulls,
       median(budget) AS budget_median, median(order_count) AS orders_median,
       coalesce(string_agg(DISTINCT weekday::TEXT, ',' ORDER BY weekday::TEXT)
                    FILTER (order_count IS NOT NULL), '') AS weekday_categories,
       (count(DISTINCT weekday) FILTER (order_count IS NOT NULL) + 2)::INT AS feature_count
FROM days
GROUP BY shop_id
