-- Every night is joined to all that was fetched before it started, and picks its own current copies.
WITH nights AS (
    SELECT date, date + INTERVAL 31 HOUR AS starts_at FROM order_span
), seen_orders AS (
    SELECT date, order_id, customer_id, instant, business_date, total, subtotal, shipping_total
    FROM nights JOIN table_orders ON fetched < starts_at
    QUALIFY row_number() OVER (PARTITION BY date, order_id ORDER BY fetch_seq DESC) = 1
), own_orders AS (
    SELECT *, customer_id IS NOT NULL AND instant > min(instant) OVER history AS has_earlier_order,
        date > min(business_date) OVER history AS has_earlier_day
    FROM seen_orders
    WINDOW history AS (PARTITION BY date, customer_id)
    QUALIFY business_date = date
), seen_prints AS (
    SELECT date, order_id, business_date, created_at[:10]::DATE AS cost_date, total_cogs
    FROM nights JOIN usable_prints ON make_timestamp(epoch_us(fetched_at)) < starts_at
    WHERE origin = 'table'
    QUALIFY row_number() OVER (PARTITION BY date, order_id ORDER BY fetch_seq DESC) = 1
        AND shop_id = (SELECT shop_id FROM primary_shop)
), seen_payouts AS (
    SELECT date, payout_id, business_date, net_amount
    FROM nights JOIN usable_payouts ON make_timestamp(epoch_us(fetched_at)) < starts_at
    WHERE origin = 'table'
    QUALIFY row_number() OVER (PARTITION BY date, payout_id ORDER BY fetch_seq DESC) = 1
), offered (date, job_name, report, key, amount, is_returning) AS (
    SELECT date, 'order_facts', 'orders', order_id::VARCHAR, total, has_earlier_order FROM own_orders
    UNION ALL SELECT date, 'session_facts', NULL, concat(order_id, '_', customer_id), total, false FROM own_orders
    UNION ALL SELECT date, 'fulfilment_facts', 'fulfilment', order_id, total_cogs, false
    FROM seen_prints WHERE business_date = date
    UNION ALL SELECT date, 'payout_facts', 'payouts', payout_id, net_amount, false
    FROM seen_payouts WHERE business_date = date
), days AS (
    SELECT date, count(order_id) AS orders, coalesce(sum(subtotal), 0) AS sales,
        count(DISTINCT customer_id) FILTER (has_earlier_day) AS returning_customers,
        count(DISTINCT customer_id) AS customers,
        if(orders > 0, round((sales * 1000)::HUGEINT // orders * 0.001, 2), 0) AS aov,
        coalesce(sum(shipping_total), 0) AS shipping
    FROM nights LEFT JOIN own_orders USING (date)
    GROUP BY date
), ads AS (
    SELECT date, arg_max([ad_spend, impressions, ad_clicks, ctr, cpc, roas], fetch_seq) AS figures
    FROM nights JOIN valid_ads USING (date) WHERE fetched < starts_at GROUP BY date
), rates AS (
    SELECT date, arg_max(exchange_rate, (quote_date, fetch_seq)) AS rate
    FROM nights JOIN valid_quotes ON fetched < starts_at AND quote_date <= date GROUP BY date
), kpis AS (
    SELECT date, returning_customers, if(rate > 0, (rate * 1000000)::HUGEINT, 1000000) AS millionths,
        round((((sales - coalesce(cogs, 0)) * 1000)::HUGEINT * millionths
            - (coalesce(figures[1], 0) * 100)::HUGEINT * 10000000) // millionths * 0.001, 2) AS profit,
        list_concat([sales, shipping, orders, aov, customers - returning_customers, returning_customers, cogs], figures)
            AS measures
    FROM days LEFT JOIN ads USING (date) LEFT JOIN rates USING (date)
        LEFT JOIN (SELECT date, sum(total_cogs) AS cogs FROM seen_prints WHERE cost_date = date GROUP BY date)
            USING (date)
        ANTI JOIN kpi_titles ON title = strftime(date, 'KPIs for %B %d, %Y')
    WHERE if(orders = 0, isodow(date) >= 6, aov > 0 AND aov <= 1000)
), written (date, job_name, amount, returning_count) AS (
    SELECT date, job_name, amount, is_returning::BIGINT FROM offered ANTI JOIN stored_keys USING (report, key)
    QUALIFY row_number() OVER (PARTITION BY job_name, key ORDER BY date) = 1
    UNION ALL SELECT date, 'daily_kpis', profit, returning_customers FROM kpis
    UNION ALL SELECT date, 'platform_metrics', amount, 0 FROM platform_metrics
    UNION ALL SELECT date, 'platform_metrics', unnest([measure FOR measure IN measures IF measure > 0]), 0
    FROM kpis ANTI JOIN stored_kpis USING (date)
)
SELECT date, job_name, count(amount) AS row_count, coalesce(sum(amount), 0) AS control_total,
    coalesce(sum(returning_count), 0)::BIGINT AS returning_count
FROM (
    SELECT date, unnest([
        'daily_kpis', 'platform_metrics', 'order_facts', 'session_facts', 'fulfilment_facts', 'payout_facts'
    ]) AS job_name
    FROM nights
) LEFT JOIN written USING (date, job_name)
GROUP BY date, job_name
