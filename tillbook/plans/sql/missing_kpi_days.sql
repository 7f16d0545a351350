WITH uncovered AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT date FROM scan_kpi_pages UNION SELECT date FROM order_span)
    EXCEPT SELECT date FROM scan_kpi_pages
)
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS day_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count
FROM (SELECT date, date - (row_number() OVER (ORDER BY date))::INT AS stretch FROM uncovered)
    LEFT JOIN daily_order_summary USING (date)
GROUP BY stretch
