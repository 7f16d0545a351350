WITH labels (measure, platform, metric_type, category, subcategory, description) AS (VALUES
    ('gross_sales', 'Shopify', 'Revenue', 'Income', 'Sales', 'Gross sales from Shopify orders'),
    ('shipping', 'Shopify', 'Shipping', 'Income', 'Shipping', 'Shipping revenue from Shopify orders'),
    ('order_count', 'Shopify', 'Orders', 'Volume', 'Orders', 'Number of Shopify orders'),
    ('aov', 'Shopify', 'AOV', 'Performance', 'Average', 'Average order value'),
    ('new_customers', 'Shopify', 'New Customers', 'Customers', 'New', 'Number of new customers'),
    ('returning_customers', 'Shopify', 'Returning Customers', 'Customers', 'Returning',
        'Number of returning customers'),
    ('ad_spend', 'Meta', 'Ad Spend', 'Expense', 'Advertising', 'Meta ads spending'),
    ('impressions', 'Meta', 'Impressions', 'Performance', 'Reach', 'Meta ads impressions'),
    ('ad_clicks', 'Meta', 'Clicks', 'Performance', 'Engagement', 'Meta ads clicks'),
    ('ctr', 'Meta', 'CTR', 'Performance', 'Rate', 'Click-through rate'),
    ('cpc', 'Meta', 'CPC', 'Performance', 'Cost', 'Cost per click'),
    ('roas', 'Meta', 'ROAS', 'Performance', 'ROI', 'Return on ad spend'),
    ('cogs', 'Printify', 'COGS', 'Expense', 'Cost of Goods', 'Cost of goods sold from Printify')
)
SELECT date, platform, metric_type, amount, category, subcategory, description
FROM (UNPIVOT (SELECT * FROM stored_kpis) ON COLUMNS(* EXCLUDE (date)) INTO NAME measure VALUE amount)
    JOIN labels USING (measure)
WHERE amount > 0
