SELECT order_id, product_categories, unmatched_lines FROM current_orders JOIN copy_categories USING (fetch_seq)
