SELECT endpoint, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, outcome, count(*) AS response_count,
    sum(if(outcome = 'ok', json_array_length(listing), 0))::BIGINT AS document_count
FROM responses
GROUP BY ALL
