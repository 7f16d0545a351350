SELECT page_id, row_number() OVER (ORDER BY settlement_day DESC, payout_id, page_id) AS position, payout_id,
    settlement_day, gross_sales, net_amount, currency, payout_status, transaction_type
FROM (
    SELECT *, try_cast(regexp_extract(settlement_date, '^\d{4}-\d\d-\d\d') AS DATE) AS settlement_day
    FROM scan_payout_pages
)
WHERE settlement_day >= '2025-12-24'
