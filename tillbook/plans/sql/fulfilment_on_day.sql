SELECT order_id, 'created' AS date_basis, created_at[:10]::DATE AS date FROM current_prints
UNION ALL
SELECT order_id, 'production', sent_to_production_at[:10]::DATE FROM current_prints WHERE produced IS NOT NULL
