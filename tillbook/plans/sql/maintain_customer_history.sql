WITH days AS (
    SELECT is_after, customer_id, business_date AS date, count(*) AS order_count,
        min(min(instant)) OVER (PARTITION BY is_after, customer_id) AS first_order_at,
        lag(business_date) OVER (PARTITION BY is_after, customer_id ORDER BY business_date) AS previous_date
    FROM (
        SELECT false AS is_after, customer_id, business_date, instant FROM current_orders
        UNION ALL SELECT true, customer_id, business_date, instant FROM merged_orders)
    WHERE customer_id IS NOT NULL
    GROUP BY is_after, customer_id, business_date
)
SELECT customer_id, date, coalesce(a.order_count, 0) AS order_count, a.first_order_at, a.previous_date, CASE
    WHEN b.order_count IS NULL THEN 'added'
    WHEN a.order_count IS NULL THEN 'removed'
    WHEN a.order_count = b.order_count AND a.first_order_at = b.first_order_at
        AND a.previous_date IS NOT DISTINCT FROM b.previous_date THEN 'kept'
    ELSE 'changed'
END AS change
FROM (SELECT * FROM days WHERE NOT is_after) b FULL JOIN (SELECT * FROM days WHERE is_after) a USING (customer_id, date)
