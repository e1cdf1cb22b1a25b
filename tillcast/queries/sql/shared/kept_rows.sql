-- One of each set of duplicates, and how many such rows its dataset has for the same day.
SELECT *,
       count(day) OVER (PARTITION BY shop_id, split, day) AS versions,
       coalesce(orders < 0 OR orders <> floor(orders), false) AS invalid
FROM (
    SELECT shop_id, split, date_text, promo_text, day, promo_word, promo,
           budget, no_budget, orders, no_orders, visits, revenue,
           budget_junk, count_junk, visits_junk, revenue_junk,
           max(whole_visits) AS whole_visits, count(*) AS copies
    FROM typed_rows
    GROUP BY ALL
)
