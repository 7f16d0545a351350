SELECT id AS product_id, product_type, tags
FROM store_products
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1
