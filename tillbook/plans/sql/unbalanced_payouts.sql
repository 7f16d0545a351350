SELECT payout_id, business_date, currency, net_amount,
    gross_sales - processing_fee + refunds_gross - refunds_fee + adjustments_gross - adjustments_fee
        + reserved_funds_gross - reserved_funds_fee + retried_payouts_gross - retried_payouts_fee AS expected_net,
    net_amount - expected_net AS difference
FROM current_payouts
WHERE difference <> 0
