SELECT * EXCLUDE (selection), date IN (
    SELECT business_date FROM usable_orders WHERE is_current AND id IN (SELECT order_id FROM scan_store_orders)
) AS refreshed
FROM sales_days
WHERE selection = 'merged'
