SELECT date, s.gross_sales, shipping, order_count, aov, new_customers, returning_customers, p.ad_spend,
    coalesce(impressions, 0) AS impressions, coalesce(ad_clicks, 0) AS ad_clicks, coalesce(ctr, 0) AS ctr,
    coalesce(cpc, 0) AS cpc, coalesce(roas, 0) AS roas, cogs, discounts, refunds, fees, exchange_rate,
    profit_usd, profit_eur, a.ad_spend IS NOT NULL AS has_ads,
    date IN (SELECT date FROM daily_cogs WHERE date_basis = 'created') AS has_cogs, fx_fallback
FROM daily_profit AS p
    JOIN daily_sales AS s USING (date)
    JOIN daily_new_returning USING (date)
    LEFT JOIN daily_ad_metrics AS a USING (date)
