SELECT order_id, tax_amount, product_cogs, shipping_cogs, total_cogs FROM current_prints
