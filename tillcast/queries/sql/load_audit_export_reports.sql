WITH passed AS (
    SELECT *
    FROM dated_days
    LEFT JOIN calendar_days ON calendar_date = order_date
    WHERE split = 'train'
    WINDOW shop AS (PARTITION BY shop_id)
    QUALIFY bool_and(calendar_date IS NOT NULL AND promo IN (0, 1)) OVER shop
        AND count(DISTINCT promo) OVER shop = 2
), members AS (
    SELECT shop_id, order_count,
           unnest(['by_promo', 'by_month', 'by_weekday']) AS report,
           unnest([promo::TEXT, order_month,
                   ['poniedziałek', 'wtorek', 'środa', 'czwartek', 'piątek', 'sobota',
                    'niedziela'][day_of_week + 1]]) AS grupa
    FROM passed
)
SELECT shop_id, report, grupa, count(*) AS total_days, count(order_count) AS valid_orders_days,
       sum(order_count) AS sum_orders,
       (200 * sum_orders::HUGEINT + valid_orders_days) // (2 * valid_orders_days) / 100
           AS avg_orders
FROM members
GROUP BY shop_id, report, grupa
