SELECT order_id, shipped_at, processing_days FROM copy_details WHERE is_current
