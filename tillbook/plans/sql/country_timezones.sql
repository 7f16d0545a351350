SELECT order_id, country, timezone FROM customer_identity
