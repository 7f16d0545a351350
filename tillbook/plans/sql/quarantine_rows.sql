SELECT source_table, fetch_seq, nullif(record_id, '') AS record_id, reason
FROM (
    SELECT 'store_orders' AS source_table, origin, fetch_seq, id::VARCHAR AS record_id, reason FROM order_copies
    UNION ALL SELECT 'fulfilment_orders', origin, fetch_seq, id, reason FROM print_copies
    UNION ALL SELECT 'store_payouts', origin, fetch_seq, payout_id, reason FROM payout_copies
)
WHERE origin = 'table' AND reason IS NOT NULL
