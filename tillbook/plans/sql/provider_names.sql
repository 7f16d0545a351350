SELECT order_id, print_provider, provider_name FROM current_prints
