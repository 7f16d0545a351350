SELECT * FROM computed_kpis ANTI JOIN kpi_titles ON title = strftime(date, 'KPIs for %B %d, %Y')
