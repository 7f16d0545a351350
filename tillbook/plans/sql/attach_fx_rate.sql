SELECT order_id, business_date, quote_date, coalesce(q.exchange_rate, 1) AS exchange_rate,
    quote_date IS NULL AS fx_fallback,
    if(q.exchange_rate > 0, round(total::DECIMAL(20, 2) * q.exchange_rate, 2), total) AS total_eur
FROM current_orders ASOF LEFT JOIN scan_fx_rates AS q ON business_date >= quote_date
