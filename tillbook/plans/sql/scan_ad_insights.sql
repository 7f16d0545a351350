SELECT * EXCLUDE (purchase_value, roas) FROM daily_ad_metrics
