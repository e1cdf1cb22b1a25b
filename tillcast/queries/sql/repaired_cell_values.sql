WITH repairs(rule_name, cell_text, cleaned_text, shop_id) AS (
    SELECT 'respelled_date', date_text, day::TEXT, shop_id
    FROM typed_rows WHERE date_text <> day::TEXT
    UNION ALL
    SELECT 'respelled_promo', promo_text, promo::TEXT, shop_id
    FROM typed_rows WHERE promo_text <> promo::TEXT
    UNION ALL
    SELECT 'missing_budget', budget_text, NULL, shop_id FROM typed_rows WHERE no_budget
    UNION ALL
    SELECT 'missing_count', count_text, NULL, shop_id FROM typed_rows WHERE no_orders
    UNION ALL
    SELECT 'impossible_count', count_text, NULL, shop_id
    FROM typed_rows WHERE orders < 0 OR orders <> floor(orders)
)
SELECT rule_name, cell_text, cleaned_text, count(*) AS repaired_rows,
       count(DISTINCT shop_id) AS shops
FROM repairs
WHERE cell_text IS NOT NULL
GROUP BY ALL
