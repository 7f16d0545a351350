SELECT order_id, total AS total_revenue, subtotal, tax AS tax_amount, shipping_total AS shipping_cost,
    discount AS discount_amount, total - discount AS net_revenue
FROM current_orders
