SELECT * FROM usable_orders WHERE origin = 'table'
