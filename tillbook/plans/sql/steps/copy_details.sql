-- What each usable copy says about its buyer, shipment, size and status.
SELECT *,
    coalesce(nullif(customer.email, ''), nullif(contact_email, ''), nullif(email, ''), '') AS customer_email,
    coalesce(nullif(CASE
        WHEN customer.first_name <> '' OR customer.last_name <> '' THEN regexp_replace(
            concat(customer.first_name, ' ', customer.last_name), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        WHEN shipping_address.name <> '' THEN shipping_address.name
        ELSE regexp_replace(
            concat(shipping_address.first_name, ' ', shipping_address.last_name),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    END, ''), 'Guest Customer #' || coalesce(order_number::VARCHAR, 'Unknown')) AS customer_name,
    CASE country
        WHEN 'United States' THEN 'America/New_York'
        WHEN 'Canada' THEN 'America/Toronto'
        WHEN 'United Kingdom' THEN 'Europe/London'
        WHEN 'Germany' THEN 'Europe/Berlin'
        WHEN 'France' THEN 'Europe/Paris'
        WHEN 'Australia' THEN 'Australia/Sydney'
        WHEN 'Japan' THEN 'Asia/Tokyo'
        ELSE 'UTC'
    END AS timezone,
    [f.created_at FOR f IN fulfillments IF f.status = 'success' AND f.created_at <> ''][1] AS shipped_text,
    CASE WHEN shipped_text SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
        THEN make_timestamp(epoch_us(try_cast(shipped_text AS TIMESTAMPTZ))) END AS shipped_at,
    coalesce(floor((epoch_us(shipped_at) - epoch_us(instant)) / 86400e6), 0)::BIGINT AS processing_days,
    CASE WHEN total < 30 THEN 'Low' WHEN total > 80 THEN 'High' ELSE 'Medium' END AS aov_category,
    CASE WHEN tags <> '' THEN split(tags, ', ') ELSE [] END AS tag_list
FROM table_orders
