SELECT order_id, lag(id) OVER w AS previous_order_id, customer_id, total AS total_price,
    (epoch_us(instant) - epoch_us(lag(instant) OVER w)) // 1000000 AS gap_seconds
FROM current_orders
WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, total ORDER BY instant, id)
QUALIFY instant <= lag(instant) OVER w + INTERVAL 600 SECOND
