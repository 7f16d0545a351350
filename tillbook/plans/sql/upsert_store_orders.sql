SELECT order_id, fetch_seq, business_date, financial_status, total AS total_price, refund_total, change
FROM merged_orders
