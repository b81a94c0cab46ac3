"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Defaults of time parameters fall inside the span of the tables they read.
"""
