SELECT shop_id, split, b.mae AS baseline_mae, t.mae AS tree_mae, b.mae - t.mae AS diff_mae,
       100 * diff_mae / nullif(b.mae, 0) AS pct_improvement
FROM ledger_entries b
JOIN ledger_entries t USING (shop_id, split)
WHERE (b.model, b.parameters, t.model, t.parameters) = ('baseline', 'median', 'tree', 'max_depth=3')
  AND split IN ('train', 'validation', 'test') AND diff_mae IS NOT NULL
