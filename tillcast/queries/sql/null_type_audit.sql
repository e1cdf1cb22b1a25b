WITH cells AS (
    SELECT merchant_id,
           unnest(['planned_ad_spend_pln', 'order_count', 'visits', 'revenue_pln']) AS column_name,
           unnest([planned_ad_spend_pln, order_count, visits, revenue_pln]) AS cell
    FROM raw_daily_orders
)
SELECT merchant_id, column_name,
       count(*) FILTER (cell IS NULL) AS real_nulls,
       count(*) FILTER (word = '') AS blank_cells,
       count(*) FILTER (missing AND word <> '') AS null_words,
       count(number) AS numbers,
       count(*) FILTER (NOT missing AND number IS NULL) AS other_text,
       null_words = 0 AND other_text = 0 AS is_clean
FROM cells
LEFT JOIN cell_meanings USING (cell)
GROUP BY merchant_id, column_name
