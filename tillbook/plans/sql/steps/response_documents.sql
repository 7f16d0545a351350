SELECT fetch_seq, fetched_at, endpoint, shop_id,
    unnest(range(json_array_length(listing)::BIGINT)) AS place,
    unnest(json_extract(listing, '$[*]')) AS doc
FROM responses
WHERE outcome = 'ok'
