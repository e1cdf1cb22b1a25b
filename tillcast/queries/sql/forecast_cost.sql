SELECT merchant_id, split, count(*) AS evaluated_days,
       sum(greatest(order_count - baseline_pred, 0) * shortfall_cost_pln) AS baseline_shortfall_pln,
       sum(greatest(baseline_pred - order_count, 0) * surplus_cost_pln) AS baseline_surplus_pln,
       baseline_shortfall_pln + baseline_surplus_pln AS baseline_cost_pln,
       sum(greatest(order_count - tree_pred, 0) * shortfall_cost_pln) AS tree_shortfall_pln,
       sum(greatest(tree_pred - order_count, 0) * surplus_cost_pln) AS tree_surplus_pln,
       tree_shortfall_pln + tree_surplus_pln AS tree_cost_pln,
       baseline_cost_pln - tree_cost_pln AS saving_pln,
       100 * saving_pln / nullif(baseline_cost_pln, 0) AS saving_pct
FROM scored_days
LEFT JOIN (
    SELECT * FROM error_costs WHERE shortfall_cost_pln + surplus_cost_pln IS NOT NULL
) USING (merchant_id)
GROUP BY merchant_id, split
