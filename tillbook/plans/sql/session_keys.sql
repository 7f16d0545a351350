SELECT order_id, session_id FROM copy_sessions WHERE is_current
