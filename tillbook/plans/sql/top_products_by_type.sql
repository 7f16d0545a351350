WITH lines AS (
    SELECT id, month, product_id, coalesce(nullif(product_type, ''), 'Unknown') AS product_type
    FROM (SELECT id, month, unnest(line_items).product_id AS product_id FROM current_orders)
        LEFT JOIN current_products USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT month, product_type,
    (row_number() OVER (PARTITION BY month, product_type ORDER BY count(DISTINCT id) DESC, product_id))::INT
        AS position,
    product_id, count(DISTINCT id) AS order_count, count(*) AS line_count
FROM lines
GROUP BY month, product_type, product_id
QUALIFY position <= 10
