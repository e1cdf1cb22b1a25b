WITH repeats AS (
    SELECT edition, day FROM edition_rows WHERE day IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT d.edition, merchant_id,
       (SELECT count(*) FROM repeats WHERE repeats.edition = d.edition) AS repeated_dates,
       count(DISTINCT order_date) FILTER (day IS NULL) AS uncovered_dates,
       count(DISTINCT day) FILTER (coalesce(weekday, -1) NOT IN (0, 1, 2, 3, 4, 5, 6))
           AS bad_weekday_dates,
       CASE WHEN d.edition IN (SELECT edition FROM repeats) THEN 'repeated_date'
            WHEN uncovered_dates > 0 THEN 'uncovered_date'
            WHEN bad_weekday_dates > 0 THEN 'bad_weekday' ELSE 'ok' END AS verdict
FROM days_by_edition d
LEFT JOIN edition_rows e ON e.edition = d.edition AND day = order_date
GROUP BY d.edition, merchant_id
