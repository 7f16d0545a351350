SELECT order_id, total AS total_price, aov_category FROM copy_details WHERE is_current
