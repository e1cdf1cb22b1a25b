SELECT shop_id, merchant_id, split, order_date, promo, planned_ad_spend_pln, order_count, visits,
       revenue_pln, orders_invalid
FROM dated_days
