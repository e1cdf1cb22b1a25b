-- Every stored day once for each delivered calendar edition.
SELECT *, unnest((SELECT list(DISTINCT edition) FROM raw_calendar)) AS edition
FROM daily_orders
