SELECT month, traffic_source, medium, utm_campaign, count(*) AS order_count,
    count(DISTINCT o.customer_id) AS customer_count,
    count(*) FILTER (customer_type = 'New Customer') AS new_customer_orders,
    sum(total) AS revenue, round((sum(total) * 1000)::HUGEINT // count(*) * 0.001, 2) AS average_order,
    sum(refund_total) AS refund_total
FROM attributed_orders AS o JOIN order_customer_type USING (order_id)
GROUP BY month, traffic_source, medium, utm_campaign
