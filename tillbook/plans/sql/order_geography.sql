SELECT order_id, country, state_province, city FROM current_orders
