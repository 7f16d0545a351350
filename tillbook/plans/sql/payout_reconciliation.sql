WITH paid AS (
    SELECT date_trunc('month', business_date)::DATE AS month, currency IN ('USD', 'EUR') AS counted,
        if(currency = 'EUR' AND exchange_rate > 0, (exchange_rate * 1000000)::HUGEINT, 1000000) AS millionths,
        if(counted, round((gross_sales * 100)::HUGEINT * 10000000 // millionths * 0.001, 2), 0) AS gross,
        if(counted, round((processing_fee * 100)::HUGEINT * 10000000 // millionths * 0.001, 2), 0) AS fee
    FROM current_payouts ASOF LEFT JOIN scan_fx_rates ON business_date >= quote_date
    WHERE status = 'PAID'
)
SELECT month, coalesce(sum(total), 0) AS order_revenue,
    coalesce(round(sum(total * 0.029 + 0.30), 2), 0) AS estimated_fees,
    coalesce(sum(gross), 0) AS paid_gross_usd, coalesce(sum(fee), 0) AS paid_fees_usd,
    order_revenue - paid_gross_usd AS gross_gap, estimated_fees - paid_fees_usd AS fee_gap,
    count(*) FILTER (counted) AS payout_count, count(*) FILTER (NOT counted) AS unconverted_count
FROM (SELECT * FROM paid UNION ALL BY NAME SELECT month, total FROM current_orders)
GROUP BY month
