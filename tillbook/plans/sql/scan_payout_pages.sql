SELECT page_id, coalesce(key, '') AS payout_id,
    coalesce(page ->> '$."Settlement Date".date.start', '') AS settlement_date,
    coalesce(try_cast(page ->> '$."Gross Sales".number' AS DECIMAL(18, 2)), 0) AS gross_sales,
    coalesce(try_cast(page ->> '$."Net Amount".number' AS DECIMAL(18, 2)), 0) AS net_amount,
    coalesce(page ->> '$.Currency.select.name', 'EUR') AS currency,
    coalesce(page ->> '$."Payout Status".select.name', 'Unknown') AS payout_status,
    coalesce(page ->> '$."Transaction Type".select.name', 'Unknown') AS transaction_type
FROM keyed_pages
WHERE report = 'payouts'
