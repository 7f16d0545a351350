WITH results AS (
    SELECT request_date, fetch_seq, fetched_at, from_json(CASE WHEN json_valid(body) THEN body END, '{"data": [{
        "spend": "VARCHAR", "impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "cpc": "VARCHAR",
        "actions": [{"action_type": "VARCHAR", "value": "VARCHAR"}]}]}').data AS found
    FROM ad_responses
), figures AS (
    SELECT request_date, fetch_seq, fetched_at, [
        try_cast(coalesce(figure, '0') AS DECIMAL(28, 9))
        FOR figure IN [
            found[1].spend, found[1].impressions, found[1].clicks, found[1].ctr, found[1].cpc,
            [a.value FOR a IN found[1].actions IF a.action_type = 'purchase'][1]
        ]
    ] AS f
    FROM results
    WHERE len(found) > 0
)
SELECT request_date AS date, round(f[1], 2) AS ad_spend, f[2]::BIGINT AS impressions, f[3]::BIGINT AS ad_clicks,
    round(f[4], 2) AS ctr, round(f[5], 2) AS cpc, round(f[6], 2) AS purchase_value,
    if(f[1] > 0 AND f[6] > 0, round((f[6] * 1000000000)::HUGEINT * 1000 // (f[1] * 1000000000)::HUGEINT * 0.001, 2), 0)
        AS roas,
    fetch_seq, make_timestamp(epoch_us(fetched_at)) AS fetched
FROM figures
WHERE list_count(f) = 6 AND f[2] = floor(f[2]) AND f[3] = floor(f[3])
