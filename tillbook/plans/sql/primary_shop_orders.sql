SELECT order_id, shop_id, business_date FROM current_prints JOIN primary_shop USING (shop_id)
