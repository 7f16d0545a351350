WITH periods AS (
    SELECT range::DATE AS opens, (range + INTERVAL 3 MONTH)::DATE AS closes
    FROM range(DATE '2024-10-01', DATE '2026-01-01', INTERVAL 3 MONTH)
)
SELECT opens || ' to ' || closes AS date_range, coalesce(p.currency, '') AS currency, count(payout_id) AS total_payouts,
    coalesce(sum(gross_sales), 0) AS total_gross_sales, coalesce(sum(processing_fee), 0) AS total_processing_fees,
    coalesce(sum(net_amount), 0) AS total_net_amount, coalesce(sum(refunds_gross), 0) AS total_refunds,
    coalesce(sum(adjustments_gross), 0) AS total_adjustments,
    if(
        total_gross_sales > 0,
        round((total_processing_fees * 10000000)::HUGEINT // (total_gross_sales * 100)::HUGEINT * 0.001, 2),
        0
    ) AS average_fee_rate
FROM periods LEFT JOIN current_payouts AS p ON instant >= opens AND instant < closes
GROUP BY opens, closes, p.currency
