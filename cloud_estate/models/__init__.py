"""Models built from log data: scoring, clustering, forecasting and recommendations."""
