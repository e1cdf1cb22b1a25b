WITH compared AS (
    SELECT shop_id, split AS filed, day,
           unnest(['train', 'validation']) AS earlier, unnest(['validation', 'test']) AS later
    FROM typed_rows
)
SELECT shop_id, later AS split,
       max(day) FILTER (filed = earlier) AS previous_end,
       min(day) FILTER (filed = later) AS first_date,
       (first_date - previous_end)::INT AS gap_days,
       CASE WHEN gap_days IS NULL THEN 'missing_split'
            WHEN gap_days >= 1 THEN 'ok' ELSE 'out_of_order' END AS status
FROM compared
GROUP BY shop_id, later
