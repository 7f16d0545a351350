SELECT * EXCLUDE (fetch_seq, order_id, is_current)
FROM copy_sessions
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY order_id) = 1
