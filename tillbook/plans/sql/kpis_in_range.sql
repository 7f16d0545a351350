SELECT * FROM stored_kpis WHERE date BETWEEN '2023-01-01' AND '2024-12-31'
