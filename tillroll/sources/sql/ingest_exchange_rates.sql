SELECT currency, rate_date, exchange FROM daily_rates
