SELECT order_id, traffic_source, medium, source_details, utm_campaign, referral_website FROM attributed_orders
