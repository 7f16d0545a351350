SELECT * FROM usable_payouts WHERE origin = 'table' AND is_current
