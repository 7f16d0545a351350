SELECT order_id, shop_id, instant AS created_at, business_date, raw_status AS status
FROM current_prints JOIN primary_shop USING (shop_id)
WHERE instant >= '2025-10-31 22:00:00' AND instant < '2025-11-30 22:00:00'
