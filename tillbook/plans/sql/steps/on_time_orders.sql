-- Each id's first copy that arrived before any fetch time had passed its day's end by 48 hours.
SELECT *, business_date + INTERVAL 70 HOUR AS closes_at
FROM table_orders JOIN (
    SELECT DISTINCT fetch_seq, make_timestamp(max(epoch_us(fetched_at)) OVER (ORDER BY fetch_seq)) AS clock
    FROM store_orders
) USING (fetch_seq)
WHERE clock < closes_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq) = 1
