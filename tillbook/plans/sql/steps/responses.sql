-- Saved responses, repeats once, with their list of documents and their outcome.
WITH parsed AS (
    SELECT DISTINCT fetch_seq, fetched_at, endpoint, shop_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM saved_responses
), located AS (
    SELECT *, CASE
        WHEN endpoint = 'orders' THEN body -> '$.orders'
        WHEN endpoint = 'products' AND json_type(body, '$.product') = 'OBJECT' THEN json_array(body -> '$.product')
        WHEN endpoint = 'fulfilment' AND json_type(body) = 'ARRAY' THEN body::JSON
        WHEN endpoint = 'fulfilment' THEN body -> '$.data'
        WHEN endpoint = 'payouts' AND coalesce(json_array_length(body, '$.errors'), 0) = 0
            THEN body -> '$.data.shopifyPaymentsAccount.payouts.edges'
    END AS listing
    FROM parsed
)
SELECT *, CASE
    WHEN body IS NULL THEN 'unreadable'
    WHEN json_type(listing) IS DISTINCT FROM 'ARRAY' THEN 'failed'
    WHEN json_array_length(listing) = 0 THEN 'empty'
    ELSE 'ok'
END AS outcome
FROM located
