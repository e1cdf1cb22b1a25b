-- The stored history with what follows from each date.
SELECT *,
       planned_ad_spend_pln AS budget,
       (isodow(order_date) - 1)::INT AS weekday,
       date_trunc('week', order_date)::DATE AS week_start,
       strftime(order_date, '%Y-%m') AS order_month,
       CASE WHEN order_date < DATE '2024-09-09' THEN 'train'
            WHEN order_date < DATE '2024-12-02' THEN 'validation'
            ELSE 'test' END AS split
FROM daily_orders
