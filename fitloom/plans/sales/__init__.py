"""Store sales: time series and forecasts."""
