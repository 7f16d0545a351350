SELECT origin, is_current, is_first_in_shop,
    order_id, business_date, created_at AS date, created_at, coalesce(sent_to_production_at, '') AS sent_to_production,
    coalesce(link, '') AS store_order_id, coalesce(raw_status, 'unknown') AS status,
    coalesce(fulfilment_type, 'ordinary') AS fulfillment_type, coalesce(metadata.order_type, 'regular') AS order_type,
    shipping_method, shop_name, total_revenue, shipping_revenue, tax_amount, product_cogs, shipping_cogs, total_cogs,
    gross_profit, net_profit, average_item_cost, gross_margin, net_margin, items_count, items_count AS variant_count,
    lead_time_hours, provider_performance, processing_status, product_titles, blueprint_ids, primary_category,
    print_provider, provider_name, customer_name, customer_country, customer_state, shipping_zone
FROM print_details JOIN print_titles USING (origin, fetch_seq, place) JOIN primary_shop USING (shop_id)
WHERE order_id NOT IN (SELECT key FROM stored_keys WHERE report = 'fulfilment')
