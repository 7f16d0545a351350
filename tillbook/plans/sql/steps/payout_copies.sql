-- Payout copies of the table and of the responses, with the reason why a copy is unusable.
WITH copies AS (
    SELECT DISTINCT 'table' AS origin, 0 AS place, fetch_seq, fetched_at, id, legacy_resource_id AS payout_id,
        issued_at, status, transaction_type, summary.charges_gross.currency_code AS currency_code,
        [
            net.amount, summary.charges_gross.amount, summary.charges_fee.amount,
            summary.refunds_fee_gross.amount, summary.refunds_fee.amount,
            summary.adjustments_gross.amount, summary.adjustments_fee.amount,
            summary.reserved_funds_gross.amount, summary.reserved_funds_fee.amount,
            summary.retried_payouts_gross.amount, summary.retried_payouts_fee.amount
        ] AS amounts
    FROM store_payouts
    UNION ALL
    SELECT 'response', place, fetch_seq, fetched_at, doc ->> '$.node.id', doc ->> '$.node.legacyResourceId',
        doc ->> '$.node.issuedAt', doc ->> '$.node.status', doc ->> '$.node.transactionType',
        doc ->> '$.node.summary.chargesGross.currencyCode',
        [doc ->> '$.node.net.amount'] || [
            json_extract_string(doc, '$.node.summary.' || name || '.amount')
            FOR name IN [
                'chargesGross', 'chargesFee', 'refundsFeeGross', 'refundsFee', 'adjustmentsGross', 'adjustmentsFee',
                'reservedFundsGross', 'reservedFundsFee', 'retriedPayoutsGross', 'retriedPayoutsFee'
            ]
        ]
    FROM response_documents
    WHERE endpoint = 'payouts'
)
SELECT *, CASE
    WHEN coalesce(payout_id, '') = '' THEN 'missing_id'
    WHEN try_cast(issued_at AS TIMESTAMPTZ) IS NULL
        OR issued_at NOT SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' THEN 'bad_time'
    WHEN list_count(amounts[:3]) < 3 THEN 'missing_amount'
    WHEN list_bool_or([amount NOT SIMILAR TO '-?\d{1,10}(\.\d\d?)?' FOR amount IN amounts]) THEN 'bad_number'
END AS reason
FROM copies
