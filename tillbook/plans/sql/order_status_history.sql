WITH marked AS (
    SELECT *, lag(id) OVER w IS NULL
        OR financial_status IS DISTINCT FROM lag(financial_status) OVER w
        OR fulfillment_status IS DISTINCT FROM lag(fulfillment_status) OVER w
        OR total <> lag(total) OVER w AS opens
    FROM table_orders
    WINDOW w AS (PARTITION BY id ORDER BY fetch_seq)
)
SELECT order_id, version, financial_status, fulfillment_status, total AS total_price,
    arg_min(fetched, fetch_seq) AS valid_from,
    lead(arg_min(fetched, fetch_seq)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
    count(*) AS copy_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY fetch_seq)::INT AS version FROM marked)
GROUP BY order_id, version, financial_status, fulfillment_status, total
