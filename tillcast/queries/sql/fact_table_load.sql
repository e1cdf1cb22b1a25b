SELECT * EXCLUDE (split, day_of_week)
FROM prepared_days
WHERE split = 'train'
QUALIFY bool_and(visits IS NOT NULL AND revenue_pln IS NOT NULL) OVER (PARTITION BY shop_id)
