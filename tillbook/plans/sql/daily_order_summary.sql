SELECT business_date AS date, count(*) AS order_count, sum(total) AS total_revenue,
    round((sum(total) * 1000)::HUGEINT // count(*) * 0.001, 2) AS average_order
FROM current_orders
GROUP BY business_date
