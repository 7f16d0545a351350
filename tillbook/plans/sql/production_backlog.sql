SELECT print_provider, date, count(*) AS waiting_orders, count(*) FILTER (date - business_date >= 3) AS overdue_orders,
    max(date - business_date)::INT AS oldest_days
FROM (
    SELECT print_provider, business_date, produced,
        unnest(generate_series(business_date, (SELECT max(business_date) FROM current_prints), INTERVAL 1 DAY))::DATE
            AS date
    FROM current_prints
    WHERE raw_status IS DISTINCT FROM 'canceled'
)
WHERE produced IS NULL OR date < (produced + INTERVAL 2 HOUR)::DATE
GROUP BY print_provider, date
