SELECT shop_id, order_date, split,
       (row_number() OVER (PARTITION BY shop_id, split ORDER BY order_date))::INT AS day_in_split,
       order_count IS NOT NULL AS labelled
FROM dated_days
