-- The mean error of every entry of the metrics ledger.
SELECT shop_id, model, parameters, split, avg(mae) AS mae FROM metrics_ledger GROUP BY ALL
