SELECT 'not_fulfilled' AS issue, o.id::VARCHAR AS record_id, o.id::VARCHAR AS store_order_id, business_date
FROM current_orders AS o ANTI JOIN current_prints AS p ON link = o.id::VARCHAR
UNION ALL
SELECT CASE
        WHEN coalesce(link, '') = '' THEN 'unlinked'
        WHEN o.id IS NULL THEN 'unknown_order'
        WHEN row_number() OVER (PARTITION BY link ORDER BY p.instant, p.id) > 1 THEN 'repeated'
    END AS issue,
    p.id, nullif(link, ''), p.business_date
FROM current_prints AS p LEFT JOIN current_orders AS o ON link = o.id::VARCHAR
QUALIFY issue IS NOT NULL
