WITH latest AS (
    SELECT DISTINCT ON (shop_id, order_date) *
    FROM valid_plans
    ORDER BY submitted_at DESC, plan_id DESC
)
SELECT merchant_id, count(*) AS planned_days,
       count(*) FILTER (d.promo <> p.promo) AS promo_changed_days,
       count(d.budget - p.budget) AS budgeted_days,
       count(*) FILTER (d.budget <> p.budget) AS budget_changed_days,
       avg(abs(d.budget - p.budget)) AS mean_budget_change
FROM dated_days d
JOIN latest p USING (shop_id, order_date)
GROUP BY merchant_id
