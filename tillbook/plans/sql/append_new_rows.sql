SELECT order_id::VARCHAR AS order_id, 'inserted' AS origin, fetch_seq, business_date, financial_status, total_price
FROM first_row_per_key
WHERE order_id::VARCHAR NOT IN (SELECT key FROM stored_keys WHERE report = 'orders')
UNION ALL BY NAME
SELECT key AS order_id, 'stored' AS origin FROM stored_keys WHERE report = 'orders'
