SELECT country, date, count(id) AS order_count, coalesce(sum(subtotal), 0) AS gross_sales
FROM (
    SELECT country, unnest((SELECT list(date) FROM order_span)) AS date
    FROM (SELECT DISTINCT country FROM current_orders)
) LEFT JOIN (SELECT id, subtotal, country, business_date AS date FROM current_orders) USING (country, date)
GROUP BY country, date
