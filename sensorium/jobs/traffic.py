"""Jobs over vehicle position reports and points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import nearest
from sensorium.operators import traffic as ops
from sensorium.sources.tables import read_table


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_positions")


def _pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poi_sites")


def grid_snap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.grid_snap(_positions(spark, data_dir))


def traffic_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_totals(_positions(spark, data_dir))


def route_breakdown_job(spark: SparkSession, data_dir: str, route: str = "Route-37") -> DataFrame:
    return ops.route_breakdown(_positions(spark, data_dir), route)


def traffic_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_pivot(_positions(spark, data_dir))


def traffic_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_window(_positions(spark, data_dir))


def grid_heatmap_job(spark: SparkSession, data_dir: str, as_of="2026-06-15 12:00:00",
                     lookback_seconds: int = 120) -> DataFrame:
    return ops.grid_heatmap(_positions(spark, data_dir), as_of, lookback_seconds)


def poi_proximity_job(spark: SparkSession, data_dir: str, as_of="2026-06-15 12:00:00",
                      lookback_seconds: int = 120) -> DataFrame:
    return ops.poi_proximity(_positions(spark, data_dir), _pois(spark, data_dir), as_of, lookback_seconds)


def poi_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.poi_type_counts(_positions(spark, data_dir), _pois(spark, data_dir))


def vehicle_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vehicle_latest(_positions(spark, data_dir))


def traffic_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_daily(_positions(spark, data_dir))


def approx_route_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_route_vehicles(_positions(spark, data_dir))


def traffic_feed_job(spark: SparkSession, data_dir: str, as_of="2026-06-15 12:00:00",
                     lookback_seconds: int = 120) -> DataFrame:
    return ops.traffic_feed(_positions(spark, data_dir), _pois(spark, data_dir), as_of, lookback_seconds)


def nearest_sites_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The `k` nearest points of interest of every position report."""
    return nearest.nearest_sites(_positions(spark, data_dir), _pois(spark, data_dir), k)


def traffic_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_levels(_positions(spark, data_dir))
