SELECT order_id, fetch_seq, shop_id, instant AS created_at, produced AS sent_to_production_at, raw_status AS status,
    link AS store_order_id, price_cents, cost_cents, items_count AS line_count
FROM usable_prints
WHERE origin = 'response' AND is_current
