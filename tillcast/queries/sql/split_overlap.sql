SELECT shop_id, day AS order_date, bool_or(split = 'train') AS in_train,
       bool_or(split = 'validation') AS in_validation, bool_or(split = 'test') AS in_test
FROM typed_rows
WHERE day IS NOT NULL AND split IN ('train', 'validation', 'test')
GROUP BY shop_id, day
HAVING count(DISTINCT split) > 1
