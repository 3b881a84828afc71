"""Sensor time-series analytics on Spark.

Readings from many environmental sensor stations are cleaned, deduplicated and
rolled up into hourly to yearly aggregates; bucketed series feed exploration
(trends, anomalies, seasonal profiles), feature engineering (lags, rolling
windows, solar position, weather) and multi-horizon forecasting. Every
operator is a ``DataFrame -> DataFrame`` function keyed by ``sensor_id`` so it
runs for the whole fleet at once.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming", "models"]
