WITH days AS (
    SELECT date, gross_sales, coalesce(a.ad_spend, 0) AS ad_spend, coalesce(c.cogs, 0) AS cogs,
        coalesce(q.exchange_rate, 1) AS exchange_rate, quote_date IS NULL AS fx_fallback,
        if(q.exchange_rate > 0, (q.exchange_rate * 1000000)::HUGEINT, 1000000) AS millionths
    FROM validate_daily_sales
        LEFT JOIN daily_ad_metrics AS a USING (date)
        LEFT JOIN (SELECT date, cogs FROM daily_cogs WHERE date_basis = 'created') AS c USING (date)
        ASOF LEFT JOIN scan_fx_rates AS q ON date >= quote_date
    WHERE is_valid
), scaled AS (
    SELECT *, (ad_spend * 100)::HUGEINT * 10000000 AS spend,
        ((gross_sales - cogs) * 1000)::HUGEINT * millionths - spend AS profit
    FROM days
)
SELECT date, gross_sales, ad_spend, cogs, exchange_rate, fx_fallback,
    round(spend // millionths * 0.001, 2) AS ad_spend_usd,
    round(profit // millionths * 0.001, 2) AS profit_usd,
    round(profit // 1000000 * 0.001, 2) AS profit_eur
FROM scaled
