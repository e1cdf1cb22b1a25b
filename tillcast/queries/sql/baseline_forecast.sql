SELECT shop_id, order_date, split, order_count, baseline_pred,
       abs(order_count - baseline_pred) AS abs_error
FROM dated_days
LEFT JOIN (SELECT merchant_id, median(order_count) AS baseline_pred FROM training_days GROUP BY ALL)
    USING (merchant_id)
WHERE split <> 'train'
