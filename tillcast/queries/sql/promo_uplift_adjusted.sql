WITH differences AS (
    SELECT merchant_id, shop_id, count(*) FILTER (promo = 1) AS promo_days,
           avg(order_count) FILTER (promo = 1) - avg(order_count) FILTER (promo = 0) AS difference,
           shop_id IS NOT NULL AND difference IS NOT NULL AS usable
    FROM dated_days
    WHERE order_count IS NOT NULL
    GROUP BY GROUPING SETS ((merchant_id), (merchant_id, shop_id, weekday))
)
SELECT merchant_id, max(difference) FILTER (shop_id IS NULL) AS raw_difference,
       count(*) FILTER (usable) AS strata,
       sum(if(usable, promo_days, 0))::BIGINT AS matched_promo_days,
       sum(difference * promo_days) FILTER (usable) / matched_promo_days AS adjusted_difference
FROM differences
GROUP BY merchant_id
