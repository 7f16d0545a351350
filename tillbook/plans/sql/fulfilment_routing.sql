SELECT order_id, print_provider, provider_name, customer_name, customer_country, customer_state, shipping_zone
FROM current_prints
