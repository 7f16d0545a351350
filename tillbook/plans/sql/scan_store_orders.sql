SELECT order_id, fetch_seq, instant AS created_at, customer_id, financial_status, landing_site,
    shipping_address.country AS country, subtotal AS subtotal_price, total AS total_price,
    shipping_total, refund_total, line_count, copy_count
FROM usable_orders
WHERE origin = 'response' AND is_current
