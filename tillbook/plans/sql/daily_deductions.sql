SELECT date, discounts, refunds FROM daily_sales
