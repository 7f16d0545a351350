SELECT * EXCLUDE (origin, is_current, is_first) FROM copy_payout_facts WHERE origin = 'table' AND is_current
