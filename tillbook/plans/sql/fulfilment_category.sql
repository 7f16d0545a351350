SELECT order_id, product_titles, blueprint_ids, primary_category
FROM current_prints JOIN print_titles USING (origin, fetch_seq, place)
