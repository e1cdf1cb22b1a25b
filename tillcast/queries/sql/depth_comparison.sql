SELECT shop_id,
       max(mae) FILTER (model = 'tree' AND parameters = 'max_depth=3') AS depth3_mae,
       max(mae) FILTER (model = 'tree' AND parameters = 'max_depth=5') AS depth5_mae,
       depth3_mae - depth5_mae AS gain, 100 * gain / nullif(depth3_mae, 0) AS gain_pct_of_depth3,
       100 * gain / nullif(max(mae) FILTER (model = 'baseline' AND parameters = 'median'), 0)
           AS gain_pct_of_baseline
FROM ledger_entries
WHERE split = 'validation'
GROUP BY shop_id
HAVING gain IS NOT NULL
