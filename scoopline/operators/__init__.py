"""DataFrame-to-DataFrame operators: silver tables, KPI marts, checks, forecast and cards."""
