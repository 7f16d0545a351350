SELECT fetch_seq, order_id, is_current,
    'session_' || md5(id || '_' || coalesce(customer_id::VARCHAR, 'guest') || '_shop.example.com')[:12] AS session_id,
    business_date, created_at AS date, coalesce(order_number, 0) AS order_number,
    if(customer_id IS NULL, 'new_visitor', 'returning_visitor') AS visitor_type,
    traffic_source, medium, utm_campaign, source_details, referral_website,
    'utm_source=' || source_details || '&utm_medium=' || medium AS utm_parameters,
    if(regexp_matches(lower(source_name), 'mobile|app'), 'mobile', 'unknown') AS device_type,
    country, state_province, city, timezone,
    if(traffic_source IN ('organic', 'paid_search'), '/products', '/') AS entry_page, '/thank-you' AS exit_page,
    total AS order_value,
    [coalesce(line.title, 'Unknown Product') FOR line IN coalesce(line_items, [])[:5]] AS products_viewed,
    true AS converted, false AS bounce_rate, true AS cart_added, true AS checkout_started
FROM copy_details JOIN copy_channels USING (fetch_seq)
