SELECT payout_id, p[1] AS property, p[2] AS kind, p[3] AS text_value, p[4] AS number_value
FROM (
    SELECT payout_id, unnest([
        ('Payout ID', 'title', payout_id, NULL),
        ('Settlement Date', 'date', settlement_date_formatted, NULL),
        ('Extraction Timestamp', 'date', '2026-01-01', NULL),
        ('Gross Sales', 'number', NULL, gross_sales),
        ('Processing Fee', 'number', NULL, processing_fee),
        ('Net Amount', 'number', NULL, net_amount),
        ('Fee Rate %', 'number', NULL, fee_rate_percent),
        ('Refunds Gross', 'number', NULL, refunds_gross),
        ('Refunds Fee', 'number', NULL, refunds_fee),
        ('Total Fees', 'number', NULL, processing_fee + refunds_fee),
        ('Currency', 'select', currency, NULL),
        ('Payout Status', 'select', coalesce(payout_status, 'paid'), NULL),
        ('Transaction Type', 'select', coalesce(transaction_type, 'DEPOSIT'), NULL),
        ('GraphQL ID', 'rich_text', coalesce(payout_graphql_id, ''), NULL)
    ]) AS p
    FROM untimed_payout_facts
)
