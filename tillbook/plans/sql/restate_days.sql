WITH restated AS (
    SELECT date, gross_sales, shipping, order_count, aov, new_customers, returning_customers,
        ad_spend, impressions, ad_clicks, ctr, cpc, roas, cogs
    FROM computed_kpis
    WHERE date IN (SELECT date FROM stored_kpis WHERE gross_sales <= 0)
)
SELECT *, 'restated' AS outcome FROM restated
UNION ALL
SELECT *, if(gross_sales <= 0, 'retry_failed', 'kept') FROM stored_kpis ANTI JOIN restated USING (date)
