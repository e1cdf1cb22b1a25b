WITH sound AS (
    SELECT edition
    FROM edition_rows
    GROUP BY edition
    HAVING count(DISTINCT day) = count(*)
       AND count(*) FILTER (weekday IN (0, 1, 2, 3, 4, 5, 6) AND weekend IN (0, 1)) = count(*)
)
SELECT edition, day AS calendar_date, weekday::INT AS day_of_week, weekend::INT AS is_weekend
FROM edition_rows
JOIN sound USING (edition)
