SELECT date, p[1] AS property, p[2] AS kind, p[3] AS text_value, p[4]::DECIMAL(24, 6) AS number_value
FROM (
    SELECT date, unnest([
        ('ID', 'title', strftime(date, 'KPIs for %B %d, %Y'), NULL),
        ('Date', 'date', date::VARCHAR, NULL),
        ('Shopify Sales', 'number', NULL, gross_sales),
        ('Shopify Shipping', 'number', NULL, shipping),
        ('Shopify Orders', 'number', NULL, order_count),
        ('Shopify AOV', 'number', NULL, aov),
        ('New Customers', 'number', NULL, new_customers),
        ('Returning Customers', 'number', NULL, returning_customers),
        ('Meta Ad Spend', 'number', NULL, ad_spend),
        ('Meta Impressions', 'number', NULL, impressions),
        ('Meta Clicks', 'number', NULL, ad_clicks),
        ('Meta CTR', 'number', NULL, ctr),
        ('Meta CPC', 'number', NULL, cpc),
        ('Meta ROAS', 'number', NULL, roas),
        ('Printify COGS', 'number', NULL, cogs),
        ('Exchange Rate', 'number', NULL, exchange_rate)
    ]) AS p
    FROM (SELECT date, COLUMNS(* EXCLUDE (date))::VARCHAR FROM daily_kpis)
)
