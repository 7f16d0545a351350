SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS date
FROM current_orders
