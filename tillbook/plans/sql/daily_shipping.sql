SELECT date, shipping FROM daily_sales
