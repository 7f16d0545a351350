SELECT * EXCLUDE (guest_orders) FROM daily_sales JOIN daily_new_returning USING (date) WHERE order_count > 0
