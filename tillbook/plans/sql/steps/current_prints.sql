SELECT * FROM print_details WHERE origin = 'table' AND is_current
