SELECT date,
    count(DISTINCT customer_id) FILTER (first_date = date) AS new_customers,
    count(DISTINCT customer_id) FILTER (first_date < date) AS returning_customers,
    count(id) FILTER (customer_id IS NULL) AS guest_orders
FROM order_span LEFT JOIN (
    SELECT *, min(business_date) OVER (PARTITION BY customer_id) AS first_date FROM current_orders
) ON business_date = date
GROUP BY date
