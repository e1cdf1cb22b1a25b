-- What every distinct text in a raw cell means. A null cell is looked up as the empty text.
SELECT cell,
       lower(bare) AS word,
       word IN ('', 'nan', 'na', 'n/a', 'null', 'none') AS missing,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(bare AS DOUBLE))
            THEN try_cast(bare AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND cell NOT LIKE '0000%'
            THEN try_cast(cell AS DATE) END AS day
FROM (
    SELECT cell, regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM (
        SELECT unnest([order_date, promo, planned_ad_spend_pln, order_count, visits, revenue_pln])
        FROM raw_daily_orders
        UNION SELECT unnest([calendar_date, day_of_week, is_weekend]) FROM raw_calendar
        UNION SELECT ''
    ) AS texts(cell)
)
