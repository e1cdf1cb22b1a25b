WITH raw_counts AS (
    SELECT split,
           [count(*), count(DISTINCT (shop_id, day)), count(*) FILTER (orders >= 0),
            count(*) FILTER (no_orders), count(*) FILTER (orders < 0), count(*) FILTER (no_budget),
            count(*) FILTER (promo_word = 'yes')] AS raw
    FROM typed_rows
    SEMI JOIN prepared_days USING (shop_id, split)
    GROUP BY split
), clean_counts AS (
    SELECT split,
           [count(*), count(DISTINCT (shop_id, order_date)), count(order_count),
            count(*) - count(order_count), 0, count(*) - count(planned_ad_spend_pln), 0] AS clean
    FROM prepared_days
    GROUP BY split
)
SELECT split,
       unnest(['rows', 'distinct_days', 'valid_orders', 'missing_orders', 'negative_orders',
               'missing_budget', 'text_promo']) AS metric,
       unnest(raw) AS before_cleaning, unnest(clean) AS after_cleaning,
       unnest(clean) - unnest(raw) AS difference
FROM raw_counts
JOIN clean_counts USING (split)
