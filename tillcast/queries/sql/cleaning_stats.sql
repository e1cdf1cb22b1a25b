SELECT shop_id, split, raw_rows, count(*) AS cleaned_rows,
       raw_rows - count(*) AS duplicates_removed,
       count(*) FILTER (promo_word = 'yes') AS promo_modified,
       count(*) FILTER (orders < 0) AS negative_orders_modified,
       count(*) FILTER (orders <> floor(orders)) AS fractional_orders_modified,
       count(*) FILTER (invalid) AS orders_invalid_count,
       count(*) FILTER (no_budget) AS missing_budget,
       count(*) FILTER (no_orders OR invalid) AS missing_orders
FROM kept_rows
JOIN dataset_faults USING (shop_id, split)
WHERE list_sum(faults[1:6]) = 0
GROUP BY shop_id, split, raw_rows
