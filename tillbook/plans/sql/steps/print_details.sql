SELECT *,
    total_revenue - product_cogs AS gross_profit,
    total_revenue - total_cogs AS net_profit,
    if(items_count > 0, round(cost_cents * 10 // items_count * 0.001, 2), 0) AS average_item_cost,
    if(price_cents > 0, round((gross_profit * 1000000)::HUGEINT // price_cents * 0.01, 1), 0) AS gross_margin,
    if(price_cents > 0, round((net_profit * 1000000)::HUGEINT // price_cents * 0.01, 1), 0) AS net_margin,
    round((epoch_us(produced) - epoch_us(instant)) // 36000000 * 0.01, 1) AS lead_time_hours,
    CASE
        WHEN produced <= instant + INTERVAL 24 HOUR THEN 'fast'
        WHEN produced <= instant + INTERVAL 72 HOUR THEN 'average'
        WHEN produced IS NOT NULL THEN 'slow'
        ELSE 'unknown'
    END AS provider_performance,
    if(sent_to_production_at <> '', 'complete', 'pending') AS processing_status,
    CASE print_provider
        WHEN '39' THEN 'Printful'
        WHEN '110' THEN 'SPOD'
        WHEN '329' THEN 'Printify Express'
        WHEN '1' THEN 'Gooten'
        WHEN '3' THEN 'T-Shirt and Sons'
        WHEN '5' THEN 'DJ (EU)'
        WHEN '99' THEN 'Awkward Styles'
        ELSE 'Provider ' || print_provider
    END AS provider_name,
    coalesce(nullif(regexp_replace(
        concat(address_to.first_name, ' ', address_to.last_name), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ), ''), 'Unknown') AS customer_name,
    coalesce(address_to.country, 'Unknown') AS customer_country,
    coalesce(address_to.region, '') AS customer_state,
    CASE
        WHEN address_to.country IN ('United States', 'US', 'USA') THEN 'domestic'
        WHEN address_to.country <> '' THEN 'international'
        ELSE 'unknown'
    END AS shipping_zone
FROM usable_prints
