SELECT order_id, fetch_seq, business_date, financial_status, total AS total_price FROM table_orders WHERE is_first
