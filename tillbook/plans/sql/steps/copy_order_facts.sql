SELECT fetch_seq, id::VARCHAR AS order_id, business_date, coalesce(order_number, 0) AS order_number,
    created_at AS date_created, coalesce(financial_status, 'unknown') AS order_status,
    total AS total_revenue, subtotal, tax AS tax_amount, shipping_total AS shipping_cost,
    discount AS discount_amount, total - discount AS net_revenue,
    customer_email, NULL AS customer_type, customer_name, country, state_province, city,
    product_categories, line_count AS items_count, 'credit_card' AS payment_method,
    coalesce(fulfillment_status, 'unfulfilled') AS fulfillment_status, tag_list AS tags,
    processing_days, aov_category, has_refund, 'web' AS traffic_source
FROM copy_details JOIN copy_categories USING (fetch_seq)
