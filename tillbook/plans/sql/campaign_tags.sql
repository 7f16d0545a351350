SELECT order_id, utm_source, utm_medium, utm_campaign, utm_content, utm_term
FROM current_orders JOIN copy_tags USING (fetch_seq)
