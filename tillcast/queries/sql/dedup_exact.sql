SELECT shop_id, split, date_text AS order_date, promo_text AS promo, budget AS planned_ad_spend_pln,
       orders AS order_count, visits, revenue AS revenue_pln, copies
FROM kept_rows
