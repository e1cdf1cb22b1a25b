SELECT merchant_id, received_at::DATE AS received_date, count(*) AS received_rows,
       count(*) FILTER (received_at::DATE - day > 1) AS late_rows,
       count(*) FILTER (promo IS NULL OR day IS NULL OR budget < 0
                        OR budget_junk IS NOT NULL OR count_junk IS NOT NULL) AS fatal_rows,
       count(*) FILTER (orders < 0 OR orders <> floor(orders)) AS invalid_orders,
       count(*) FILTER (no_orders) AS missing_orders, count(*) FILTER (no_budget) AS missing_budget
FROM typed_rows
GROUP BY merchant_id, received_date
