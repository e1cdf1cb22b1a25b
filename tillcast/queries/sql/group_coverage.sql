SELECT shop_id, split, count(*) FILTER (promo = 0) AS plain_days,
       count(*) FILTER (promo = 1) AS promo_days,
       count(*) FILTER (promo NOT IN (0, 1)) AS other_days,
       concat_ws(',', if(plain_days = 0, '0', NULL), if(promo_days = 0, '1', NULL))
           AS missing_groups,
       missing_groups = '' AND other_days = 0 AS covered
FROM dated_days
GROUP BY shop_id, split
