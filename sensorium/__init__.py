"""Sensor telemetry and vehicle traffic analytics on Spark.

The package turns a message log of JSON sensor readings into a Parquet archive,
keyed per-metric tables and dashboard views (averages, current values, gauge
bands, trailing histories), and counts vehicle position reports by route, time
window, grid cell and point of interest.  Every operator is a DataFrame-to-
DataFrame function built from Spark's built-in expressions, so the same code
runs on a batch table and on a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
