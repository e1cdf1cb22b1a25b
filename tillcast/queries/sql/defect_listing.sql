WITH defects AS (
    SELECT shop_id, split, date_text,
           unnest(['duplicate', 'blank_budget', 'blank_orders', 'negative_orders', 'text_promo'])
               AS defect,
           unnest([copies - 1, if(no_budget, copies, 0), if(no_orders, copies, 0),
                   if(orders < 0, copies, 0), if(promo_word = 'yes', copies, 0)]) AS found
    FROM kept_rows
)
SELECT shop_id, split, date_text AS order_date, defect, sum(found)::BIGINT AS hits
FROM defects
WHERE found > 0
GROUP BY ALL
