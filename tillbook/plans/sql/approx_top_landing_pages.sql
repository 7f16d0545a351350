SELECT regexp_extract(landing_site, '^[^?#]*') AS landing_page, count(*) AS orders_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_orders
FROM current_orders
WHERE landing_site <> ''
GROUP BY landing_page
QUALIFY orders_estimate * 500 >= total_orders
