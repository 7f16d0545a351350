SELECT currency, count(*) AS payout_count, sum(gross_sales) AS total_gross, sum(processing_fee) AS total_fees,
    sum(net_amount) AS total_net, sum(refunds_gross) AS total_refunds, sum(adjustments_gross) AS total_adjustments,
    if(total_gross > 0, round((total_fees * 10000000)::HUGEINT // (total_gross * 100)::HUGEINT * 0.001, 2), 0)
        AS average_fee_rate
FROM untimed_payout_facts
GROUP BY currency
