SELECT payout_id, instant AS issued_at, instant = '2025-10-01' AS at_end, currency, gross_sales, net_amount
FROM current_payouts
WHERE instant BETWEEN '2025-07-01' AND '2025-10-01'
