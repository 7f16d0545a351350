SELECT order_id, shipping_zone FROM current_prints
