WITH rolling AS (
    SELECT country, date, gross_sales,
        sum(gross_sales) OVER (PARTITION BY country ORDER BY date ROWS 6 PRECEDING) AS sales_7d,
        sum(gross_sales) OVER (PARTITION BY country ORDER BY date ROWS 27 PRECEDING) AS sales_28d,
        sum(gross_sales) OVER (PARTITION BY country, date_trunc('month', date) ORDER BY date) AS month_to_date
    FROM country_days
)
SELECT now.*, if(
    earlier.sales_7d > 0,
    round(((now.sales_7d - earlier.sales_7d) * 1000000)::HUGEINT // (earlier.sales_7d * 100)::HUGEINT * 0.01, 1),
    NULL
) AS week_change_percent
FROM rolling AS now LEFT JOIN rolling AS earlier ON earlier.country = now.country AND earlier.date = now.date - 7
