SELECT f.* EXCLUDE (fetch_seq) REPLACE (t.customer_type AS customer_type)
FROM copy_order_facts AS f
    JOIN current_orders AS o ON o.fetch_seq = f.fetch_seq
    JOIN order_customer_type AS t ON t.order_id = o.id
WHERE f.order_id NOT IN (SELECT key FROM stored_keys WHERE report = 'orders')
