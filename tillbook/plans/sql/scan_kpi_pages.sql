WITH decoded AS (
    SELECT page_id, created_time, CASE WHEN json_valid(properties_json) THEN properties_json END AS page,
        try_cast(regexp_extract(page ->> '$.Date.date.start', '^\d{4}-\d\d-\d\d') AS DATE) AS date,
        [
            coalesce(try_cast(json_extract_string(page, '$."' || label || '".number') AS DECIMAL(28, 9)), 0)
            FOR label IN [
                'Shopify Sales', 'Shopify Shipping', 'Shopify Orders', 'Shopify AOV', 'New Customers',
                'Returning Customers', 'Meta Ad Spend', 'Meta Impressions', 'Meta Clicks', 'Meta CTR', 'Meta CPC',
                'Meta ROAS', 'Printify COGS'
            ]
        ] AS m
    FROM kpi_pages
)
SELECT page_id, date, round(m[1], 2) AS gross_sales, round(m[2], 2) AS shipping, m[3]::BIGINT AS order_count,
    round(m[4], 2) AS aov, m[5]::BIGINT AS new_customers, m[6]::BIGINT AS returning_customers,
    round(m[7], 2) AS ad_spend, m[8]::BIGINT AS impressions, m[9]::BIGINT AS ad_clicks, round(m[10], 2) AS ctr,
    round(m[11], 2) AS cpc, round(m[12], 2) AS roas, round(m[13], 2) AS cogs,
    date IS NOT NULL AND row_number() OVER (PARTITION BY date ORDER BY created_time DESC, page_id DESC) = 1 AS is_latest
FROM decoded
