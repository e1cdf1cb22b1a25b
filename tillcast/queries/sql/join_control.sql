WITH unjoined AS (
    SELECT merchant_id, count(*) AS rows_before, sum(order_count) AS sum_before
    FROM daily_orders
    GROUP BY merchant_id
), joined AS (
    SELECT d.edition, merchant_id, count(*) AS rows_after, sum(order_count) AS sum_after
    FROM days_by_edition d
    LEFT JOIN edition_rows e ON e.edition = d.edition AND day = order_date
    GROUP BY ALL
)
SELECT edition, merchant_id, rows_before, rows_after, sum_before, sum_after,
       rows_after - rows_before AS rows_difference,
       coalesce(sum_after - sum_before, 0) AS sum_difference,
       if(rows_difference = 0 AND abs(sum_difference) < 0.00001, 'identical', 'fan_out') AS status
FROM joined
JOIN unjoined USING (merchant_id)
