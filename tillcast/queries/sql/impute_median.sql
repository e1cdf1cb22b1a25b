SELECT shop_id, order_date, merchant_id, coalesce(budget, learned) AS budget_used,
       budget IS NULL AND learned IS NOT NULL AS imputed
FROM dated_days
LEFT JOIN (SELECT merchant_id, median(budget) AS learned FROM training_days GROUP BY ALL)
    USING (merchant_id)
