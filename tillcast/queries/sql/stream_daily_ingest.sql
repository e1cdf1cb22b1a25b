SELECT shop_id, split, day AS order_date, sum(copies)::BIGINT AS received_rows,
       if(count(*) = 1, 'ok', 'conflict') AS status,
       if(count(*) = 1, max(promo), NULL) AS promo,
       if(count(*) = 1, max(budget), NULL) AS planned_ad_spend_pln,
       if(count(*) = 1, max(orders) FILTER (NOT invalid), NULL) AS order_count,
       if(count(*) = 1, max(invalid::INT), NULL) AS orders_invalid
FROM kept_rows
WHERE promo IS NOT NULL AND day IS NOT NULL AND budget_junk IS NULL AND count_junk IS NULL
  AND coalesce(budget, 0) >= 0
GROUP BY shop_id, split, day
