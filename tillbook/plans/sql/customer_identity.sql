SELECT order_id, customer_email, customer_name, country, state_province, city, timezone
FROM copy_details
WHERE is_current
