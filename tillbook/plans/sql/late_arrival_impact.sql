WITH seen AS (
    SELECT * FROM table_orders
    WHERE fetched < business_date + INTERVAL 30 HOUR
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1
)
SELECT business_date AS date, count(*) FILTER (NOT final) AS seen_orders, count(*) FILTER (final) AS final_orders,
    count(*) FILTER (late) AS late_orders, sum(if(final, 0, subtotal)) AS seen_sales,
    sum(if(final, subtotal, 0)) AS final_sales, sum(if(final, subtotal, -subtotal)) AS missed_sales
FROM (
    SELECT business_date, subtotal, false AS final, false AS late FROM seen
    UNION ALL SELECT business_date, subtotal, true, id NOT IN (SELECT id FROM seen) FROM current_orders
)
GROUP BY business_date
