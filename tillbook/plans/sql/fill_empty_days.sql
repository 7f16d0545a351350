SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0)
FROM (SELECT unnest(generate_series(DATE '2024-12-01', DATE '2026-01-31', INTERVAL 1 DAY))::DATE AS date)
    LEFT JOIN daily_sales USING (date)
