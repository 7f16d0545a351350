SELECT *,
    id AS order_id,
    nullif(customer.id, 0) AS customer_id,
    make_timestamp(epoch_us(created_at::TIMESTAMPTZ)) AS instant,
    make_timestamp(epoch_us(fetched_at)) AS fetched,
    (instant + INTERVAL 2 HOUR)::DATE AS business_date,
    date_trunc('month', business_date)::DATE AS month,
    total_price::DECIMAL(18, 2) AS total,
    subtotal_price::DECIMAL(18, 2) AS subtotal,
    coalesce(total_tax::DECIMAL(18, 2), 0) AS tax,
    coalesce(total_discounts::DECIMAL(18, 2), 0) AS discount,
    coalesce(list_sum(shipping_prices::DECIMAL(18, 2)[]), 0) AS shipping_total,
    coalesce(list_sum(refund_amounts::DECIMAL(18, 2)[]), 0) AS refund_total,
    coalesce(len(refunds), 0) > 0 AS has_refund,
    coalesce(len(line_items), 0) AS line_count,
    coalesce(nullif(shipping_address.country, ''), 'Unknown') AS country,
    coalesce(nullif(shipping_address.province, ''), 'Unknown') AS state_province,
    coalesce(nullif(shipping_address.city, ''), 'Unknown') AS city,
    row_number() OVER (PARTITION BY origin, id ORDER BY fetch_seq DESC, place DESC) = 1 AS is_current,
    row_number() OVER (PARTITION BY origin, id ORDER BY fetch_seq, place) = 1 AS is_first,
    count(*) OVER (PARTITION BY origin, id) AS copy_count
FROM order_copies
WHERE reason IS NULL
