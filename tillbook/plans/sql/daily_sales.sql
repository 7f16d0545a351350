SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0)
FROM order_span LEFT JOIN (SELECT * EXCLUDE (selection) FROM sales_days WHERE selection = 'current') USING (date)
