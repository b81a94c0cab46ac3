"""Streams fed in several micro-batches end where the batch answer is, and results do not
depend on how the data is partitioned."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import compare
from conftest import data_root
from sensorium import schemas
from sensorium.jobs import sql
from sensorium.jobs.catalog import JOBS
from sensorium.sources.tables import read_table, stream_folder
from sensorium.streaming import live


def _split(spark, data_dir, name, path, parts, key):
    """Write a table as `parts` files in order of `key`, one after the other."""
    bounds = F.ntile(parts).over(Window.partitionBy(F.lit(0)).orderBy(key))
    df = read_table(spark, data_dir, name).withColumn("_part", bounds)
    for p in range(1, parts + 1):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def odd_dir():
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def duck(odd_dir):
    return compare.duck(odd_dir)


def test_live_minute_view_over_several_batches(spark, odd_dir, duck, tmp_path):
    folder = str(tmp_path / "archive")
    _split(spark, odd_dir, "reading_archive", folder, 4, "seq")
    view = live.LiveMinuteView(spark, str(tmp_path / "view"))
    view.run_available(stream_folder(spark, folder, schemas.ARCHIVE, max_files_per_trigger=1))
    cols, expected = compare.duck_rows(duck, sql.load("live_snapshot_stream"))
    got = compare.spark_rows(view.read())
    assert got == expected, compare.diff(expected, got)


@pytest.mark.parametrize("name", ["duplicate_readings", "sensor_gaps", "minute_summary", "hold_last", "poi_type_counts"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = compare.spark_rows(JOBS[name](spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = compare.spark_rows(JOBS[name](spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize(
    "name", ["archive_scan", "daily_averages", "live_snapshot", "format_wire_timestamp", "traffic_window",
             "late_readings", "snapshot_series", "stale_sensors"],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = compare.spark_rows(JOBS[name](spark, odd_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        denver = compare.spark_rows(JOBS[name](spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == denver
