SELECT date, order_count, fees FROM daily_sales
