SELECT shop_id, model, parameters, max(mae) FILTER (split = 'train') AS train_mae,
       max(mae) FILTER (split = 'validation') AS validation_mae,
       max(mae) FILTER (split = 'test') AS test_mae,
       validation_mae - train_mae AS validation_gap, test_mae - validation_mae AS test_gap,
       100 * test_gap / nullif(validation_mae, 0) AS test_gap_pct
FROM ledger_entries
GROUP BY shop_id, model, parameters
