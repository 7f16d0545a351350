WITH timed AS (
    SELECT *, [
        if(
            t SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                AND try_cast(t AS TIMESTAMPTZ) IS NOT NULL,
            t[:10] || 'T' || replace(t[12:], 'Z', '+00:00'),
            NULL
        )
        FOR t IN [created_at, sent_to_production]
    ] AS times
    FROM fulfilment_facts
)
SELECT order_id, p[1] AS property, p[2] AS kind, p[3] AS text_value, p[4] AS number_value, p[5] AS list_value
FROM (
    SELECT order_id, unnest([
        ('Order ID', 'title', order_id, NULL, NULL),
        ('Shopify Order ID', 'rich_text', store_order_id, NULL, NULL),
        ('Print Provider', 'rich_text', print_provider, NULL, NULL),
        ('Shop Name', 'rich_text', shop_name, NULL, NULL),
        ('Blueprint IDs', 'rich_text', blueprint_ids, NULL, NULL),
        ('Provider Name', 'rich_text', provider_name, NULL, NULL),
        ('Status', 'select', status, NULL, NULL),
        ('Fulfillment Type', 'select', fulfillment_type, NULL, NULL),
        ('Order Type', 'select', order_type, NULL, NULL),
        ('Processing Status', 'select', processing_status, NULL, NULL),
        ('Shipping Method', 'select', shipping_method, NULL, NULL),
        ('Primary Category', 'select', primary_category, NULL, NULL),
        ('Provider Performance', 'select', provider_performance, NULL, NULL),
        ('Customer Country', 'select', customer_country, NULL, NULL),
        ('Customer State', 'select', customer_state, NULL, NULL),
        ('Shipping Zone', 'select', shipping_zone, NULL, NULL),
        ('Total Revenue', 'number', NULL, total_revenue, NULL),
        ('Product COGS', 'number', NULL, product_cogs, NULL),
        ('Shipping COGS', 'number', NULL, shipping_cogs, NULL),
        ('Total COGS', 'number', NULL, total_cogs, NULL),
        ('Tax Amount', 'number', NULL, tax_amount, NULL),
        ('Gross Profit', 'number', NULL, gross_profit, NULL),
        ('Net Profit', 'number', NULL, net_profit, NULL),
        ('Gross Margin', 'number', NULL, gross_margin::DECIMAL(18, 2), NULL),
        ('Net Margin', 'number', NULL, net_margin::DECIMAL(18, 2), NULL),
        ('Shipping Revenue', 'number', NULL, shipping_revenue, NULL),
        ('Items Count', 'number', NULL, items_count, NULL),
        ('Average Item Cost', 'number', NULL, average_item_cost, NULL),
        ('Variant Count', 'number', NULL, variant_count, NULL),
        ('Lead Time Hours', 'number', NULL, lead_time_hours, NULL),
        ('Date', 'date', date[:10], NULL, NULL),
        ('Created At', 'date', times[1], NULL, NULL),
        ('Sent to Production', 'date', times[2], NULL, NULL),
        ('Product Titles', 'multi_select', NULL, NULL, [title[:100] FOR title IN product_titles[:10]])
    ]) AS p
    FROM timed
)
