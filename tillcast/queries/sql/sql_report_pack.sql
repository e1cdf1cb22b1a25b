WITH days AS (
    SELECT *,
           row_number() OVER (PARTITION BY shop_id ORDER BY order_date) AS by_date,
           row_number() OVER (PARTITION BY shop_id ORDER BY order_count DESC, order_date)
               AS by_count
    FROM dated_days
    LEFT JOIN calendar_days ON calendar_date = order_date
    WHERE split = 'train'
), single_days AS (
    SELECT 1 AS question, * FROM days WHERE by_date <= 10
    UNION ALL SELECT 2, * FROM days WHERE promo = 1
    UNION ALL SELECT 3, * FROM days WHERE by_count <= 5 AND order_count IS NOT NULL
    UNION ALL SELECT 9, * FROM days WHERE by_date <= 10
    UNION ALL SELECT 10, * FROM days WHERE day_of_week IS NULL
), grouped_days AS (
    SELECT shop_id, 4 AS question, 'all' AS label, order_date, order_count FROM days
    UNION ALL SELECT shop_id, 5, promo::TEXT, order_date, order_count FROM days
    UNION ALL SELECT shop_id, 6, order_month, order_date, order_count FROM days
    UNION ALL SELECT shop_id, 7, coalesce(day_of_week::TEXT, 'none'), order_date, order_count
              FROM days
    UNION ALL SELECT shop_id, 8, 'all', order_date, order_count
              FROM days WHERE calendar_date IS NULL
    UNION ALL SELECT DISTINCT shop_id, 8, 'all', NULL::DATE, NULL::DOUBLE FROM days
)
SELECT shop_id, question, order_date::TEXT AS group_label, promo, day_of_week, is_weekend,
       1::BIGINT AS total_days, (order_count IS NOT NULL)::BIGINT AS valid_orders_days,
       order_count AS sum_orders, order_count AS avg_orders
FROM single_days
UNION ALL
SELECT shop_id, question, label, NULL, NULL, NULL,
       count(order_date), count(order_count) AS known, sum(order_count) AS total,
       CASE WHEN question = 7 THEN (200 * total::HUGEINT + known) // (2 * known) / 100
            ELSE avg(order_count) END
FROM grouped_days
GROUP BY shop_id, question, label
