SELECT id::VARCHAR AS order_id, fetch_seq, business_date, financial_status, total AS total_price
FROM current_orders
WHERE id::VARCHAR NOT IN (SELECT key FROM stored_keys WHERE report = 'orders')
