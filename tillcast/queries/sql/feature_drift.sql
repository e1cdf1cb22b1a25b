WITH compared AS (
    SELECT merchant_id, holdout, split = 'train' AS is_train, promo, budget
    FROM (SELECT *, unnest(['validation', 'test']) AS holdout FROM dated_days)
    WHERE split IN ('train', holdout)
), gaps AS (
    SELECT *,
           count(budget) FILTER (is_train) OVER up_to
               / nullif(count(budget) FILTER (is_train) OVER whole, 0)
           - count(budget) FILTER (NOT is_train) OVER up_to
               / nullif(count(budget) FILTER (NOT is_train) OVER whole, 0) AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY merchant_id, holdout),
           up_to AS (PARTITION BY merchant_id, holdout ORDER BY budget)
)
SELECT merchant_id, holdout AS split,
       count(*) FILTER (is_train) AS train_days, count(*) FILTER (NOT is_train) AS split_days,
       avg((promo = 1)::INT) FILTER (NOT is_train) - avg((promo = 1)::INT) FILTER (is_train)
           AS promo_share_change,
       avg((budget IS NULL)::INT) FILTER (NOT is_train)
           - avg((budget IS NULL)::INT) FILTER (is_train)
           AS missing_budget_change,
       max(abs(gap)) AS budget_distance
FROM gaps
GROUP BY merchant_id, holdout
HAVING train_days > 0 AND split_days > 0
