WITH touched AS (
    SELECT traffic_source, total, list((instant, id, traffic_source)) OVER (
        PARTITION BY customer_id, if(customer_id IS NULL, id, 0)
        ORDER BY instant RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND CURRENT ROW
    ) AS touches
    FROM attributed_orders
)
SELECT traffic_source, sum(first) AS first_touch_revenue, sum(last) AS last_touch_revenue,
    fsum(share) AS linear_revenue
FROM (
    SELECT traffic_source, 0 AS first, total AS last, 0 AS share FROM touched
    UNION ALL SELECT list_min(touches)[3], total, 0, 0 FROM touched
    UNION ALL SELECT unnest(touches)[3], 0, 0, total::DOUBLE / len(touches) FROM touched
)
GROUP BY traffic_source
