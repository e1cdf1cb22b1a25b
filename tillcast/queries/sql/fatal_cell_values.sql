WITH hits(rule_name, cell_text, shop_id) AS (
    SELECT 'bad_promo', promo_text, shop_id FROM typed_rows WHERE promo IS NULL
    UNION ALL SELECT 'bad_date', date_text, shop_id FROM typed_rows WHERE day IS NULL
    UNION ALL SELECT 'budget_text', budget_text, shop_id
              FROM typed_rows WHERE budget_junk IS NOT NULL
    UNION ALL SELECT 'negative_budget', budget_text, shop_id FROM typed_rows WHERE budget < 0
    UNION ALL SELECT 'count_text', count_text, shop_id FROM typed_rows WHERE count_junk IS NOT NULL
)
SELECT rule_name, cell_text, count(*) AS bad_rows, count(DISTINCT shop_id) AS shops,
       min(shop_id) AS first_shop_id
FROM hits
GROUP BY ALL
