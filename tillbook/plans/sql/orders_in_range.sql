SELECT order_id, instant AS created_at, business_date, current_orders.created_at[:10]::DATE AS written_date,
    total AS total_price
FROM current_orders
WHERE instant >= '2025-09-30 22:00:00' AND instant < '2025-11-30 22:00:00'
