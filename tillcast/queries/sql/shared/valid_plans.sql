-- Every valid plan once, with the day that it is for.
SELECT DISTINCT plan_id, shop_id, submitted_at, promo, planned_ad_spend_pln AS budget,
       try_cast(replace(plan_date, '/', '-') AS DATE) AS order_date
FROM day_plans
WHERE regexp_full_match(plan_date, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}')
  AND order_date >= DATE '0001-01-01' AND promo IN (0, 1) AND coalesce(budget, 0) >= 0
