SELECT * EXCLUDE (fetch_seq, order_id, is_current)
FROM copy_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY fetch_seq) = 1
