SELECT order_id, p[1] AS property, p[2] AS kind, p[3] AS text_value, p[4] AS number_value, p[5] AS list_value
FROM (
    SELECT order_id, unnest([
        ('Order ID', 'title', order_id, NULL, NULL),
        ('Date Created', 'date', date_created[:10], NULL, NULL),
        ('Order Number', 'number', NULL, order_number, NULL),
        ('Total Revenue', 'number', NULL, total_revenue, NULL),
        ('Subtotal', 'number', NULL, subtotal, NULL),
        ('Tax Amount', 'number', NULL, tax_amount, NULL),
        ('Shipping Cost', 'number', NULL, shipping_cost, NULL),
        ('Discount Amount', 'number', NULL, discount_amount, NULL),
        ('Net Revenue', 'number', NULL, net_revenue, NULL),
        ('Items Count', 'number', NULL, items_count, NULL),
        ('Processing Days', 'number', NULL, processing_days, NULL),
        ('Order Status', 'select', order_status, NULL, NULL),
        ('Customer Type', 'select', customer_type, NULL, NULL),
        ('Country', 'select', country, NULL, NULL),
        ('Traffic Source', 'select', traffic_source, NULL, NULL),
        ('Payment Method', 'select', payment_method, NULL, NULL),
        ('AOV Category', 'select', aov_category, NULL, NULL),
        ('Customer Name', 'rich_text', customer_name, NULL, NULL),
        ('State/Province', 'rich_text', state_province, NULL, NULL),
        ('City', 'rich_text', city, NULL, NULL),
        ('Has Refund', 'checkbox', has_refund::VARCHAR, NULL, NULL),
        (if(customer_email <> '', 'Customer Email', NULL), 'email', customer_email, NULL, NULL),
        (if(product_categories <> [], 'Product Categories', NULL), 'multi_select', NULL, NULL, product_categories[:10]),
        (
            if(tags <> [], 'Tags', NULL), 'multi_select', NULL, NULL,
            [tag FOR tag IN tags[:10] IF tag NOT SIMILAR TO '[\t-\r\x85\pZ]*']
        )
    ]) AS p
    FROM order_facts
)
WHERE p[1] IS NOT NULL
