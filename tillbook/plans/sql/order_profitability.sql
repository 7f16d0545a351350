SELECT order_id, business_date, coalesce(prints, 0) AS fulfilment_count, total AS total_price, refund_total,
    round(total * 0.029 + 0.30, 2) AS payment_fee, cogs,
    total - tax - refund_total - payment_fee - cogs AS contribution
FROM current_orders
    LEFT JOIN (SELECT link, count(*) AS prints, sum(total_cogs) AS cogs FROM current_prints GROUP BY link)
    ON link = id::VARCHAR
