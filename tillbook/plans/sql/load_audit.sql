WITH offered AS (
    SELECT 'orders' AS report, id::VARCHAR AS key, fetch_seq, fetched_at FROM store_orders
    UNION ALL SELECT 'fulfilment', id, fetch_seq, fetched_at FROM fulfilment_orders
    UNION ALL SELECT 'payouts', legacy_resource_id, fetch_seq, fetched_at FROM store_payouts
), judged AS (
    SELECT report, make_timestamp(epoch_us(fetched_at))::DATE AS run_date, CASE
        WHEN coalesce(offered.key, '') = '' THEN 'failed'
        WHEN s.key IS NOT NULL OR row_number() OVER (PARTITION BY report, key ORDER BY fetch_seq) > 1 THEN 'skipped'
        ELSE 'successful'
    END AS outcome
    FROM offered LEFT JOIN stored_keys AS s USING (report, key)
)
SELECT report, run_date, count(*) FILTER (outcome = 'successful') AS successful,
    count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'failed') AS failed,
    count(*) AS total, bool_and(outcome <> 'failed') AS run_ok
FROM judged
GROUP BY report, run_date
