WITH means AS (
    SELECT shop_id, weekday, sum(order_count) / count(*) AS mean
    FROM dated_days
    WHERE order_count IS NOT NULL
    GROUP BY ALL
)
SELECT shop_id,
       first(weekday ORDER BY mean DESC, weekday) AS best_weekday, max(mean) AS best_avg,
       first(weekday ORDER BY mean, weekday) AS worst_weekday, min(mean) AS worst_avg,
       best_avg - worst_avg AS difference, best_avg / nullif(worst_avg, 0) AS ratio,
       100 * difference / nullif(worst_avg, 0) AS uplift_pct
FROM means
GROUP BY shop_id
