-- For every dataset, how many kept rows have each fault, in the order in which faults are reported.
SELECT shop_id, split, sum(copies)::BIGINT AS raw_rows,
       [count(*) FILTER (promo IS NULL),
        count(*) FILTER (day IS NULL),
        count(*) FILTER (versions > 1),
        count(budget_junk),
        count(*) FILTER (budget < 0),
        count(count_junk),
        count(day) FILTER (calendar_date IS NULL)] AS faults
FROM kept_rows
LEFT JOIN calendar_days ON calendar_date = day
GROUP BY shop_id, split
