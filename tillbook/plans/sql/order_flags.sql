SELECT order_id::BIGINT AS order_id, order_status, fulfillment_status, items_count, tags, has_refund,
    payment_method, traffic_source
FROM copy_order_facts SEMI JOIN current_orders USING (fetch_seq)
