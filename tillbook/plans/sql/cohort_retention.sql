WITH members AS (
    SELECT customer_id, month, total, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM current_orders
    WHERE customer_id IS NOT NULL
), grid AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month) FROM current_orders))))::INT
        AS months_since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY cohort_month)
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    round(count(DISTINCT customer_id) * 10000 // cohort_size * 0.01, 1) AS retention_percent,
    coalesce(sum(total), 0) AS revenue,
    sum(sum(total)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM grid
    LEFT JOIN (SELECT *, datediff('month', cohort_month, month) AS months_since FROM members)
    USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
