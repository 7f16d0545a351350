SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, ((SELECT max(date) FROM order_span) - max(business_date))::INT AS recency_days,
        count(*) AS order_count, sum(total) AS revenue
    FROM current_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
