WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week, count(*) AS day_count, sum(new_customers)::BIGINT AS new_customers,
        sum(if(
            exchange_rate > 0,
            round((ad_spend * 100)::HUGEINT * 10000000 // (exchange_rate * 1000000)::HUGEINT * 0.001, 2),
            ad_spend
        )) AS ad_spend_usd,
        sum(gross_sales) AS gross_sales
    FROM validate_daily_sales JOIN daily_ad_metrics USING (date) JOIN daily_new_returning USING (date)
        ASOF LEFT JOIN scan_fx_rates ON date >= quote_date
    WHERE is_valid
    GROUP BY week
)
SELECT *,
    if(new_customers > 0, round((ad_spend_usd * 1000)::HUGEINT // new_customers * 0.001, 2), NULL)
        AS cost_per_new_customer,
    if(ad_spend_usd > 0, round((gross_sales * 100000)::HUGEINT // (ad_spend_usd * 100)::HUGEINT * 0.001, 2), NULL)
        AS blended_roas
FROM weeks
