WITH training AS (
    SELECT *,
           CASE WHEN promo_word = 'yes' THEN 1
                WHEN regexp_full_match(promo_word, '[+-]?[0-9]+') THEN try_cast(promo_word AS INT)
           END AS code
    FROM kept_rows
    WHERE split = 'train'
)
SELECT shop_id, day AS order_date, code AS promo, budget AS planned_ad_spend_pln,
       CASE WHEN orders >= 0 THEN orders END AS order_count, whole_visits AS visits,
       revenue AS revenue_pln, coalesce(orders < 0, false)::INT AS orders_invalid
FROM training
QUALIFY bool_and(code IS NOT NULL AND versions = 1) OVER (PARTITION BY shop_id)
