-- The days that models may learn from.
SELECT * FROM dated_days WHERE split = 'train' AND order_count IS NOT NULL
