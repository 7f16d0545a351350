SELECT business_date AS date, currency, count(*) AS payout_count, sum(gross_sales) AS total_gross,
    sum(processing_fee) AS total_fees, sum(net_amount) AS total_net
FROM current_payouts
GROUP BY business_date, currency
