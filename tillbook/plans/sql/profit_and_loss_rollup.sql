SELECT *, profit_usd + shipping + refunds - fees AS profit_after_fees,
    if(gross_sales > 0, round((profit_usd * 1000000)::HUGEINT // (gross_sales * 100)::HUGEINT * 0.01, 1), 0)
        AS margin_percent
FROM (
    SELECT period, count(*) AS day_count, sum(order_count)::BIGINT AS order_count,
        sum(COLUMNS(* EXCLUDE (period, order_count)))
    FROM (
        SELECT order_count, s.gross_sales, shipping, discounts, refunds, fees, cogs, ad_spend_usd, profit_usd,
            unnest([strftime(date, '%Y-%m'), year(date) || '-Q' || quarter(date), strftime(date, '%Y'), 'all'])
                AS period
        FROM daily_profit JOIN daily_sales AS s USING (date)
    )
    GROUP BY period
)
