SELECT * EXCLUDE (status, shipping_method),
    id AS order_id,
    status AS raw_status,
    coalesce(shipping_method, 'standard') AS shipping_method,
    make_timestamp(epoch_us(created_at::TIMESTAMPTZ)) AS instant,
    (instant + INTERVAL 2 HOUR)::DATE AS business_date,
    CASE WHEN sent_to_production_at SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
        THEN make_timestamp(epoch_us(try_cast(sent_to_production_at AS TIMESTAMPTZ))) END AS produced,
    metadata.shop_order_id AS link,
    coalesce(total_price::BIGINT, 0) AS price_cents,
    coalesce(list_sum([l.cost::BIGINT * coalesce(l.quantity::BIGINT, 1) FOR l IN line_items]), 0)::BIGINT AS cost_cents,
    price_cents * 0.01 AS total_revenue,
    coalesce(total_shipping::BIGINT, 0) * 0.01 AS shipping_revenue,
    coalesce(total_tax::BIGINT, 0) * 0.01 AS tax_amount,
    cost_cents * 0.01 AS product_cogs,
    coalesce(list_sum([l.shipping_cost::BIGINT * coalesce(l.quantity::BIGINT, 1) FOR l IN line_items]), 0)::BIGINT
        * 0.01 AS shipping_cogs,
    product_cogs + shipping_cogs + tax_amount AS total_cogs,
    coalesce(len(line_items), 0) AS items_count,
    coalesce([l.print_provider_id FOR l IN line_items IF l.product_id <> ''][1], '') AS print_provider,
    row_number() OVER (PARTITION BY origin, id ORDER BY fetch_seq DESC, place DESC) = 1 AS is_current,
    row_number() OVER (PARTITION BY origin, id ORDER BY fetch_seq, place) = 1 AS is_first,
    row_number() OVER (PARTITION BY origin, id, shop_id ORDER BY fetch_seq, place) = 1 AS is_first_in_shop
FROM print_copies
WHERE reason IS NULL
