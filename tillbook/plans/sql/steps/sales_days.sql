-- The sales measures per day, over three selections of orders.
SELECT selection, business_date AS date, count(*) AS order_count, sum(subtotal) AS gross_sales,
    round((sum(subtotal) * 1000)::HUGEINT // count(*) * 0.001, 2) AS aov,
    sum(shipping_total) AS shipping,
    -greatest(sum(discount), 0) AS discounts,
    -greatest(sum(refund_total), 0) AS refunds,
    round(sum(total * 0.029 + 0.30), 2) AS fees
FROM (
    SELECT 'current' AS selection, * FROM current_orders
    UNION ALL BY NAME SELECT 'merged' AS selection, * FROM merged_orders
    UNION ALL BY NAME SELECT 'on_time' AS selection, * FROM on_time_orders
)
GROUP BY selection, business_date
