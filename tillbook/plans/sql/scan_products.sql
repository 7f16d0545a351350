SELECT product_id, product_type, tags, origin
FROM (
    SELECT *, 'table' AS origin, NULL AS fetch_seq FROM current_products
    UNION ALL
    SELECT try_cast(doc ->> 'id' AS BIGINT), doc ->> 'product_type', doc ->> 'tags', 'response', fetch_seq
    FROM response_documents
    WHERE endpoint = 'products'
)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetch_seq DESC NULLS LAST) = 1
