SELECT order_id, lead_time_hours, provider_performance, processing_status FROM current_prints
