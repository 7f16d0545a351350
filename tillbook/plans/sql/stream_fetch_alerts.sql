SELECT endpoint, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour, count(*) AS response_count,
    count(*) FILTER (outcome IN ('failed', 'unreadable')) AS bad_responses,
    2 * bad_responses > response_count AS is_alert
FROM responses
GROUP BY endpoint, hour
