SELECT key AS payout_id, id IS NOT NULL AS found, instant AS settlement_date, status AS payout_status, currency,
    gross_sales, processing_fee, net_amount, fee_rate_percent
FROM stored_keys LEFT JOIN usable_payouts ON origin = 'table' AND id = 'gid://shopify/ShopifyPaymentsPayout/' || key
WHERE report = 'payouts'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetch_seq DESC) = 1
