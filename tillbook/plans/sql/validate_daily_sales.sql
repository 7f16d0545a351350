SELECT date, order_count, gross_sales, aov, reason IN ('ok', 'weekend_zero') AS is_valid, reason
FROM (
    SELECT *, CASE
        WHEN order_count = 0 THEN if(isodow(date) >= 6, 'weekend_zero', 'weekday_zero')
        WHEN gross_sales < 0 THEN 'negative_sales'
        WHEN aov <= 0 OR aov > 1000 THEN 'suspicious_aov'
        ELSE 'ok'
    END AS reason
    FROM daily_sales
)
