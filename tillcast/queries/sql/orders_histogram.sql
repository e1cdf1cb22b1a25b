WITH bins AS (
    SELECT merchant_id, bin_low,
           count(*) FILTER (order_count >= bin_low AND order_count < bin_low + 10
                            OR order_count = 140 AND bin_low = 130) AS bin_days,
           count(*) FILTER (order_count >= 70 AND order_count < 100) AS central_days
    FROM (SELECT *, unnest(range(30, 140, 10))::INT AS bin_low FROM daily_orders)
    GROUP BY merchant_id, bin_low
)
SELECT merchant_id, bin_low, bin_low + 10 AS bin_high, bin_days,
       100 * bin_days / nullif(sum(bin_days) OVER merchant, 0) AS share_pct,
       bin_days > 0 AND bin_days = max(bin_days) OVER merchant AS is_modal, central_days
FROM bins
WINDOW merchant AS (PARTITION BY merchant_id)
