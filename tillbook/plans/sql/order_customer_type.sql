SELECT order_id, customer_id,
    (SELECT min(instant) FROM current_orders AS other WHERE other.customer_id = o.customer_id) AS first_order_at,
    CASE
        WHEN customer_id IS NULL THEN 'Guest'
        WHEN instant > min(instant) OVER (PARTITION BY customer_id) THEN 'Returning Customer'
        ELSE 'New Customer'
    END AS customer_type
FROM current_orders AS o
