-- The payout facts without their extraction time, which only the run itself knows.
SELECT origin, is_current, is_first,
    payout_id, business_date, instant AS settlement_date, issued_at[:10] AS settlement_date_formatted,
    status AS payout_status, transaction_type, currency, gross_sales, processing_fee, net_amount, fee_rate_percent,
    refunds_gross, refunds_fee, adjustments_gross, adjustments_fee, reserved_funds_gross, reserved_funds_fee,
    retried_payouts_gross, retried_payouts_fee, id AS payout_graphql_id, 'graphql_payout' AS data_source
FROM usable_payouts
WHERE payout_id NOT IN (SELECT key FROM stored_keys WHERE report = 'payouts')
