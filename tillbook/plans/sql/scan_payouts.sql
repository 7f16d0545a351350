SELECT payout_id, fetch_seq, instant AS issued_at, status, transaction_type, currency,
    gross_sales, processing_fee, refunds_gross, net_amount
FROM usable_payouts
WHERE origin = 'response' AND is_current
