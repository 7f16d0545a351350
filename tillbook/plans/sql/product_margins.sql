WITH lines AS (
    SELECT order_id, business_date, price_cents, (tax_amount * 100)::BIGINT AS tax_cents,
        generate_subscripts(line_items, 1) AS line, unnest(line_items) AS item
    FROM current_prints
), weighed AS (
    SELECT *, coalesce(item.quantity::BIGINT, 1) AS quantity, coalesce(item.cost::BIGINT, 0) * quantity AS cost,
        if(max(cost) OVER (PARTITION BY order_id) > 0, greatest(cost, 0), 1) AS weight
    FROM lines
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY line) AS through,
        sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighed
), products AS (
    SELECT date_trunc('month', business_date)::DATE AS month, coalesce(item.product_id, '') AS product_id,
        count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
        sum(round((price_cents * through * 10 // whole)::BIGINT * 0.001, 2)
            - round((price_cents * (through - weight) * 10 // whole)::BIGINT * 0.001, 2)) AS total_revenue,
        sum(round((tax_cents * through * 10 // whole)::BIGINT * 0.001, 2)
            - round((tax_cents * (through - weight) * 10 // whole)::BIGINT * 0.001, 2)) AS tax_amount,
        sum(cost)::BIGINT * 0.01 AS product_cogs,
        sum(coalesce(item.shipping_cost::BIGINT, 0) * quantity)::BIGINT * 0.01 AS shipping_cogs
    FROM running
    GROUP BY 1, 2
)
SELECT month, product_id, title, order_count, units, total_revenue, tax_amount, product_cogs, shipping_cogs,
    product_cogs + shipping_cogs + tax_amount AS total_cogs,
    total_revenue - product_cogs AS gross_profit,
    total_revenue - total_cogs AS net_profit,
    if(total_revenue > 0, round((gross_profit * 1000000)::HUGEINT // (total_revenue * 100)::BIGINT * 0.01, 1), 0)
        AS gross_margin,
    if(total_revenue > 0, round((net_profit * 1000000)::HUGEINT // (total_revenue * 100)::BIGINT * 0.01, 1), 0)
        AS net_margin
FROM products LEFT JOIN fulfilment_catalogue USING (product_id)
