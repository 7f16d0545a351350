SELECT session_id, p[1] AS property, p[2] AS kind, p[3] AS text_value, p[4] AS number_value, p[5] AS list_value
FROM (
    SELECT session_id, unnest([
        ('Session ID', 'title', session_id, NULL, NULL),
        ('Date', 'date', date[:10], NULL, NULL),
        ('Order Value', 'number', NULL, order_value, NULL),
        ('Visitor Type', 'select', visitor_type, NULL, NULL),
        ('Traffic Source', 'select', traffic_source, NULL, NULL),
        ('Medium', 'select', medium, NULL, NULL),
        ('Device Type', 'select', device_type, NULL, NULL),
        ('Country', 'select', country, NULL, NULL),
        ('Timezone', 'select', timezone, NULL, NULL),
        ('Campaign Name', 'rich_text', utm_campaign, NULL, NULL),
        ('Order Number', 'rich_text', order_number::VARCHAR, NULL, NULL),
        ('Source Details', 'rich_text', if(referral_website = '', source_details, referral_website), NULL, NULL),
        ('UTM Parameters', 'rich_text', utm_parameters, NULL, NULL),
        ('State/Province', 'rich_text', state_province, NULL, NULL),
        ('City', 'rich_text', city, NULL, NULL),
        ('Entry Page', 'rich_text', entry_page, NULL, NULL),
        ('Exit Page URL', 'rich_text', exit_page, NULL, NULL),
        ('Bounce Rate', 'checkbox', bounce_rate::VARCHAR, NULL, NULL),
        ('Converted', 'checkbox', converted::VARCHAR, NULL, NULL),
        ('Cart Added', 'checkbox', cart_added::VARCHAR, NULL, NULL),
        ('Checkout Started', 'checkbox', checkout_started::VARCHAR, NULL, NULL),
        (
            if(products_viewed <> [], 'Product Categories', NULL), 'multi_select', NULL, NULL,
            [title[:100] FOR title IN products_viewed IF title <> '']
        )
    ]) AS p
    FROM session_facts
)
WHERE p[1] IS NOT NULL
