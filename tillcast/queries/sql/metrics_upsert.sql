WITH scores AS (
    SELECT shop_id, [avg(baseline_error), avg(tree_error)] AS errors, count(*) AS days
    FROM scored_days
    WHERE split = 'test'
    GROUP BY shop_id
)
SELECT * EXCLUDE (predict_time_seconds)
FROM metrics_ledger
WHERE split IS DISTINCT FROM 'test' OR shop_id NOT IN (SELECT shop_id FROM scores)
UNION ALL
SELECT shop_id, unnest(['baseline', 'tree']), unnest(['median', 'max_depth=3']), 'test',
       round_even(unnest(errors) * 10000, 0) / 10000, days, 'v1', 0
FROM scores
