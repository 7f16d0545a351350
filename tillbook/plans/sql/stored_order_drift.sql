WITH latest AS (
    SELECT key, page ->> '$."Order Status".select.name' AS stored_status,
        try_cast(page ->> '$."Total Revenue".number' AS DECIMAL(18, 2)) AS stored_revenue,
        count(*) OVER (PARTITION BY key) AS page_count
    FROM keyed_pages
    WHERE report = 'orders' AND key <> ''
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY created_time DESC, page_id DESC) = 1
)
SELECT key AS order_id,
    CASE
        WHEN id IS NULL THEN 'unknown_order'
        WHEN stored_status IS DISTINCT FROM financial_status
            THEN if(stored_revenue IS DISTINCT FROM total, 'both', 'status')
        WHEN stored_revenue IS DISTINCT FROM total THEN 'revenue'
    END AS drift,
    stored_status, financial_status AS current_status, stored_revenue, total AS current_revenue, page_count
FROM latest LEFT JOIN current_orders ON key = id::VARCHAR
WHERE drift IS NOT NULL
