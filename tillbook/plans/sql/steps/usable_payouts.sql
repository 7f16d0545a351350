SELECT *,
    make_timestamp(epoch_us(issued_at::TIMESTAMPTZ)) AS instant,
    instant::DATE AS business_date,
    coalesce(currency_code, 'EUR') AS currency,
    [coalesce(amount::DECIMAL(18, 2), 0) FOR amount IN amounts] AS sums,
    sums[1] AS net_amount, sums[2] AS gross_sales, sums[3] AS processing_fee,
    sums[4] AS refunds_gross, sums[5] AS refunds_fee, sums[6] AS adjustments_gross, sums[7] AS adjustments_fee,
    sums[8] AS reserved_funds_gross, sums[9] AS reserved_funds_fee,
    sums[10] AS retried_payouts_gross, sums[11] AS retried_payouts_fee,
    if(gross_sales > 0, round((processing_fee * 100)::HUGEINT * 100000 // (gross_sales * 100)::HUGEINT * 0.001, 2), 0)
        AS fee_rate_percent,
    row_number() OVER (PARTITION BY origin, payout_id ORDER BY fetch_seq DESC, place DESC) = 1 AS is_current,
    row_number() OVER (PARTITION BY origin, payout_id ORDER BY fetch_seq, place) = 1 AS is_first
FROM payout_copies
WHERE reason IS NULL
