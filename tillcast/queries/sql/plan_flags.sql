SELECT plan_id, shop_id, coalesce(budget, fill) AS budget_used, train_max,
       CASE WHEN train_max IS NULL THEN 'no_history' WHEN budget IS NULL THEN 'imputed'
            WHEN budget > train_max THEN 'extrapolated' ELSE 'in_range' END AS flag
FROM valid_plans
LEFT JOIN shop_budgets USING (shop_id)
