SELECT date_basis, date, count(*) AS order_count, sum(total_cogs) AS cogs, sum(product_cogs) AS product_only,
    sum(product_cogs + tax_amount) AS product_and_tax,
    min(total_cogs) AS min_order_cogs, max(total_cogs) AS max_order_cogs
FROM current_prints JOIN primary_shop USING (shop_id) JOIN fulfilment_on_day USING (order_id)
GROUP BY date_basis, date
