WITH learned AS (
    SELECT shop_id, median(budget) AS fill, list(DISTINCT weekday) AS seen
    FROM training_days
    GROUP BY shop_id
    HAVING count(budget) > 0
), days AS (
    SELECT *, if(list_contains(seen, weekday), weekday, -1) AS own
    FROM dated_days
    JOIN learned USING (shop_id)
)
SELECT shop_id, order_date, split, coalesce(budget, fill) AS budget,
       (own = 0)::INT AS dow_0, (own = 1)::INT AS dow_1, (own = 2)::INT AS dow_2,
       (own = 3)::INT AS dow_3, (own = 4)::INT AS dow_4, (own = 5)::INT AS dow_5,
       (own = 6)::INT AS dow_6, promo
FROM days
