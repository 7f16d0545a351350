SELECT category, count(*) AS order_count, count(*) FILTER (has_refund) AS refunded_orders, sum(total) AS revenue,
    sum(refund_total) AS refund_total,
    round(count(*) FILTER (has_refund) * 100000 // count(*) * 0.001, 2) AS refund_rate_percent
FROM (
    SELECT has_refund, total, refund_total, unnest(product_categories) AS category
    FROM current_orders JOIN order_categories USING (order_id)
)
GROUP BY category
