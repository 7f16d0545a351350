SELECT *, if(
    shipping_cogs > 0, round((shipping_revenue * 1000000)::HUGEINT // (shipping_cogs * 100)::HUGEINT * 0.01, 1), NULL
) AS recovered_percent
FROM (
    SELECT date_trunc('month', business_date)::DATE AS month, shipping_zone, count(*) AS order_count,
        count(*) FILTER (shipping_revenue < shipping_cogs) AS subsidised_orders,
        sum(shipping_revenue) AS shipping_revenue, sum(shipping_cogs) AS shipping_cogs
    FROM current_prints
    GROUP BY month, shipping_zone
)
