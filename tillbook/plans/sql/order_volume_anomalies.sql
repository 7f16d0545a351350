SELECT country, date, order_count,
    (median(order_count::DOUBLE) OVER w)::DECIMAL(18, 2) AS usual_count,
    (mad(order_count::DOUBLE) OVER w)::DECIMAL(18, 2) AS usual_deviation,
    CASE
        WHEN abs(order_count - usual_count) <= 5 * greatest(usual_deviation, 1) THEN 'normal'
        ELSE if(order_count > usual_count, 'high', 'low')
    END AS flag
FROM country_days
WINDOW w AS (PARTITION BY country ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 28
