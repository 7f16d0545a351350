SELECT date, min_order_cogs, max_order_cogs FROM daily_cogs WHERE date_basis = 'created'
