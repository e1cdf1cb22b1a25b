WITH keys(source_name, scope_name, shop_id, day) AS (
    SELECT 'orders', split, shop_id, day FROM typed_rows
    UNION ALL SELECT 'calendar', edition, 0, day FROM edition_rows
)
SELECT source_name, scope_name, count(*) AS total_rows, count(day) AS keyed_rows,
       count(DISTINCT (shop_id, day)) FILTER (day IS NOT NULL) AS distinct_keys,
       keyed_rows - distinct_keys AS surplus_rows, surplus_rows = 0 AS is_unique
FROM keys
GROUP BY source_name, scope_name
