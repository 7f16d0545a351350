SELECT request_date AS quote_date, coalesce(try_cast(quote ->> '$.rates.EUR' AS DECIMAL(18, 6)), 0) AS exchange_rate,
    fetch_seq, make_timestamp(epoch_us(fetched_at)) AS fetched
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS quote FROM fx_responses)
WHERE json_type(quote, '$.rates') = 'OBJECT'
