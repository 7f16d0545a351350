SELECT quote_date, exchange_rate
FROM valid_quotes
QUALIFY row_number() OVER (PARTITION BY quote_date ORDER BY fetch_seq DESC) = 1
