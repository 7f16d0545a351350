SELECT f.* EXCLUDE (fetch_seq) REPLACE (CASE
    WHEN customer_id IS NULL THEN 'Guest'
    WHEN instant > min(instant) OVER (PARTITION BY customer_id ORDER BY o.fetch_seq) THEN 'Returning Customer'
    ELSE 'New Customer'
END AS customer_type)
FROM copy_order_facts AS f JOIN table_orders AS o ON o.fetch_seq = f.fetch_seq
WHERE is_first
