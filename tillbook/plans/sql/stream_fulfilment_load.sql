SELECT * EXCLUDE (origin, is_current, is_first_in_shop)
FROM copy_fulfilment_facts
WHERE origin = 'response' AND is_first_in_shop
