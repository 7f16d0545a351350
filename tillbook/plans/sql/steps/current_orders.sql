SELECT * FROM table_orders WHERE is_current
