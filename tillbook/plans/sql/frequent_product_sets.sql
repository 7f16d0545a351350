WITH RECURSIVE lines AS (
    SELECT id, product_id, count(DISTINCT id) OVER () AS n, count(*) OVER (PARTITION BY product_id) AS own
    FROM (SELECT DISTINCT id, unnest(line_items).product_id AS product_id FROM current_orders)
    WHERE product_id IS NOT NULL
), grown AS (
    SELECT id, [product_id] AS members, own::DOUBLE AS expected FROM lines
    UNION ALL
    SELECT id, members || [product_id], expected * own / n
    FROM grown JOIN lines USING (id)
    WHERE product_id > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= greatest(3, n / 5000)
)
SELECT array_to_string(members, ',') AS product_set, len(members)::INT AS set_size, count(*) AS order_count,
    count(*) / any_value(expected) AS lift
FROM grown
WHERE len(members) > 1
GROUP BY members
