SELECT merchant_id, shop_id,
       count(*) FILTER (split = 'validation') AS validation_days,
       margin,
       count(*) FILTER (split = 'test') AS test_days,
       sum(greatest(gap * shortfall, -gap * surplus)) FILTER (split = 'test') AS plain_cost_pln,
       sum(greatest((gap - margin) * shortfall, (margin - gap) * surplus))
           FILTER (split = 'test') AS margin_cost_pln
FROM (
    SELECT *,
           min(gap) FILTER (split = 'validation' AND surplus * covered >= shortfall * (days - covered))
               OVER (PARTITION BY merchant_id, shop_id) AS margin
    FROM (
        SELECT merchant_id, shop_id, split, order_count - tree_pred AS gap,
               shortfall_cost_pln AS shortfall, surplus_cost_pln AS surplus,
               count(*) OVER period AS days,
               count(*) OVER (period ORDER BY order_count - tree_pred) AS covered
        FROM scored_days
        JOIN error_costs USING (merchant_id)
        WHERE shortfall_cost_pln > 0 AND surplus_cost_pln > 0
        WINDOW period AS (PARTITION BY merchant_id, shop_id, split)
    )
)
WHERE margin IS NOT NULL
GROUP BY merchant_id, shop_id, margin
