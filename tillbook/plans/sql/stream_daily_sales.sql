SELECT * EXCLUDE (selection)
FROM sales_days
WHERE selection = 'on_time'
    AND date + INTERVAL 70 HOUR <= (SELECT make_timestamp(epoch_us(max(fetched_at))) FROM store_orders)
