SELECT * EXCLUDE (fetch_seq, fetched)
FROM valid_ads
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetch_seq DESC) = 1
