-- Every close works all figures out anew from the copies that it sees.
WITH closes AS (
    SELECT unnest(generate_series(min(fetched), max(fetched), INTERVAL 1 MONTH))::DATE AS close_month
    FROM (
        SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)) + INTERVAL 2 HOUR)::TIMESTAMP AS fetched
        FROM (SELECT fetched_at FROM store_orders UNION ALL SELECT fetched_at FROM fulfilment_orders))
), copies AS (
    SELECT 'store ' || id AS record, fetch_seq, fetched_at, month,
        1 AS order_count, subtotal AS gross_sales, refund_total, 0 AS cogs
    FROM table_orders
    UNION ALL
    SELECT 'print ' || id, fetch_seq, fetched_at, (created_at[:7] || '-01')::DATE,
        0, 0, 0, CASE WHEN shop_id = (SELECT shop_id FROM primary_shop) THEN total_cogs ELSE 0 END
    FROM usable_prints WHERE origin = 'table'
), found AS (
    SELECT * FROM closes
    JOIN copies ON make_timestamp(epoch_us(fetched_at)) + INTERVAL 2 HOUR < close_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY close_month, record ORDER BY fetch_seq DESC) = 1
), differences AS (
    SELECT close_month, month, sum(sign * order_count)::BIGINT AS order_count, sum(sign * gross_sales) AS gross_sales,
        sum(sign * refund_total) AS refund_total, sum(sign * cogs) AS cogs
    FROM (
        SELECT *, 1 AS sign FROM found
        UNION ALL SELECT * REPLACE ((close_month + INTERVAL 1 MONTH)::DATE AS close_month), -1 FROM found)
    WHERE close_month IN (SELECT close_month FROM closes)
    GROUP BY close_month, month
)
SELECT *, month < close_month AS is_adjustment
FROM differences
WHERE order_count <> 0 OR gross_sales <> 0 OR refund_total <> 0 OR cogs <> 0
