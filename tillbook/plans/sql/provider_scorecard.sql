SELECT print_provider, date_trunc('month', business_date)::DATE AS month, count(*) AS order_count,
    count(*) FILTER (provider_performance = 'fast') AS fast_orders,
    count(*) FILTER (provider_performance = 'average') AS average_orders,
    count(*) FILTER (provider_performance = 'slow') AS slow_orders,
    count(*) FILTER (provider_performance = 'unknown') AS unknown_orders,
    list_sort(list(lead_time_hours))[(count(lead_time_hours) + 1) // 2] AS median_lead_hours,
    list_sort(list(lead_time_hours))[(9 * count(lead_time_hours) + 9) // 10] AS p90_lead_hours,
    sum(total_revenue) AS total_revenue, sum(total_cogs) AS total_cogs,
    if(sum(price_cents) > 0, round((sum(net_profit) * 1000000)::HUGEINT // sum(price_cents) * 0.01, 1), 0) AS net_margin
FROM current_prints
GROUP BY print_provider, month
