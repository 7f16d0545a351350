SELECT o.order_id, p.id AS fulfilment_id, (epoch_us(p.instant) - epoch_us(o.instant)) // 1000000 AS wait_seconds,
    CASE
        WHEN p.id IS NOT NULL THEN 'matched'
        WHEN (SELECT make_timestamp(epoch_us(max(fetched_at))) FROM fulfilment_orders) > o.instant + INTERVAL 72 HOUR
            THEN 'overdue'
        ELSE 'waiting'
    END AS state
FROM table_orders AS o
    LEFT JOIN (SELECT * FROM usable_prints WHERE origin = 'table' AND is_first) AS p
    ON link = o.id::VARCHAR AND p.instant BETWEEN o.instant AND o.instant + INTERVAL 24 HOUR
WHERE o.is_first
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.instant, p.id) = 1
