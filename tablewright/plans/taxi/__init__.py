"""Airport taxi demand: hourly aggregation, seasonality and next-hour forecasting."""
