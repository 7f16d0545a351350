SELECT
    CASE WHEN o.country IS NULL THEN 'all' WHEN o.state_province IS NULL THEN 'country'
        WHEN o.city IS NULL THEN 'province' ELSE 'city' END AS level,
    coalesce(o.country, '') AS country, coalesce(o.state_province, '') AS state_province, coalesce(o.city, '') AS city,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(total) AS revenue,
    round((sum(total) * 1000)::HUGEINT // count(*) * 0.001, 2) AS average_order
FROM current_orders AS o
GROUP BY ROLLUP (o.country, o.state_province, o.city)
HAVING count(*) > 0
