SELECT shop_id, split, day AS order_date, versions, sum(copies)::BIGINT AS raw_rows,
       min(orders) AS min_count, max(orders) AS max_count
FROM kept_rows
WHERE versions > 1
GROUP BY ALL
