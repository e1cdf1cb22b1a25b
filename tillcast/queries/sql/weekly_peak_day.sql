WITH days AS (
    SELECT merchant_id, weekday, order_count = max(order_count) OVER shop_week AS is_peak
    FROM dated_days
    WINDOW shop_week AS (PARTITION BY merchant_id, shop_id, week_start)
    QUALIFY count(order_count) OVER shop_week = 7
)
SELECT merchant_id, weekday AS day_of_week, count(*) AS full_weeks,
       count(*) FILTER (is_peak) AS peak_weeks, 100 * peak_weeks / full_weeks AS peak_share_pct
FROM days
GROUP BY merchant_id, weekday
