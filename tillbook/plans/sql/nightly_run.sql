WITH fresh_metrics AS (
    SELECT date, unnest([
        gross_sales, shipping, order_count, aov, new_customers, returning_customers,
        ad_spend, impressions, ad_clicks, ctr, cpc, roas, cogs
    ]) AS amount
    FROM daily_kpis ANTI JOIN stored_kpis USING (date)
), metrics AS (
    SELECT date FROM platform_metrics UNION ALL SELECT date FROM fresh_metrics WHERE amount > 0
)
SELECT job_name, row_count, row_count AS key_count, first_date, last_date
FROM (
    SELECT 'daily_kpis' AS job_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM daily_kpis
    UNION ALL SELECT 'platform_metrics', count(*), min(date), max(date) FROM metrics
    UNION ALL SELECT 'order_facts', count(*), min(business_date), max(business_date) FROM order_facts
    UNION ALL SELECT 'session_facts', count(*), min(business_date), max(business_date) FROM session_facts
    UNION ALL SELECT 'fulfilment_facts', count(*), min(business_date), max(business_date) FROM fulfilment_facts
    UNION ALL SELECT 'payout_facts', count(*), min(business_date), max(business_date) FROM untimed_payout_facts
)
