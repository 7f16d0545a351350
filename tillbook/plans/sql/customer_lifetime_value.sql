SELECT customer_id, count(*) AS order_count, min(o.business_date) AS first_date, max(o.business_date) AS last_date,
    first(traffic_source ORDER BY instant, id) AS first_source, sum(total) AS revenue,
    sum(o.refund_total) AS refund_total, coalesce(sum(p.cogs), 0) AS cogs,
    sum(total - o.refund_total - coalesce(p.cogs, 0)) AS lifetime_value,
    count(*) FILTER (fulfilment_count = 0) AS uncosted_orders
FROM attributed_orders AS o JOIN order_profitability AS p USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
