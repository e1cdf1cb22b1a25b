-- Every raw row with its cells read; a junk column holds text that is neither missing nor a number.
SELECT r.shop_id, r.merchant_id, r.split, r.received_at,
       r.order_date AS date_text, r.promo AS promo_text,
       r.planned_ad_spend_pln AS budget_text, r.order_count AS count_text,
       d.day, p.word AS promo_word,
       CASE p.word WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN 'yes' THEN 1 END AS promo,
       b.number AS budget, b.missing AS no_budget, c.number AS orders, c.missing AS no_orders,
       v.number AS visits, m.number AS revenue,
       CASE WHEN v.number = floor(v.number) THEN try_cast(v.word AS BIGINT) END AS whole_visits,
       CASE WHEN b.number IS NULL AND NOT b.missing THEN b.cell END AS budget_junk,
       CASE WHEN c.number IS NULL AND NOT c.missing THEN c.cell END AS count_junk,
       CASE WHEN v.number IS NULL AND NOT v.missing THEN v.cell END AS visits_junk,
       CASE WHEN m.number IS NULL AND NOT m.missing THEN m.cell END AS revenue_junk
FROM raw_daily_orders r
JOIN cell_meanings d ON d.cell = coalesce(r.order_date, '')
JOIN cell_meanings p ON p.cell = coalesce(r.promo, '')
JOIN cell_meanings b ON b.cell = coalesce(r.planned_ad_spend_pln, '')
JOIN cell_meanings c ON c.cell = coalesce(r.order_count, '')
JOIN cell_meanings v ON v.cell = coalesce(r.visits, '')
JOIN cell_meanings m ON m.cell = coalesce(r.revenue_pln, '')
