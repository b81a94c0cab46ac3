"""Table layouts, idempotent writes, the ingest stream and the approximate aggregates."""

import math
import os
import time

import pytest
from pyspark.sql import functions as F

import python_decoder as rd
from sensorium.jobs import sensor as sensor_jobs
from sensorium.jobs import streams as stream_jobs
from sensorium.operators import messages as ops
from sensorium.operators import readings as reading_ops
from sensorium.operators import traffic
from sensorium.plans import archive, keyed
from sensorium.plans.storage import VersionedTable
from sensorium.sources.tables import read_table


def test_versioned_table_reads_newest_complete_version(spark, tmp_path):
    base = str(tmp_path / "t")
    table = VersionedTable(spark, base)
    table.write(spark.range(3))
    table.write(spark.range(5))
    # A newer version folder without the committer's _SUCCESS marker is a write in progress.
    os.makedirs(f"{base}/v9999999999999999-unfinished")
    assert table.read().count() == 5


def test_migrate_rerun_publishes_the_same_rows(spark, odd, tmp_path):
    legacy = read_table(spark, odd, "legacy_archive")
    base = str(tmp_path / "migrated")
    first = sorted(map(tuple, archive.migrate_legacy(spark, legacy, base).collect()))
    second = sorted(map(tuple, archive.migrate_legacy(spark, legacy, base).collect()))
    assert first == second
    assert len(first) == legacy.select("id").distinct().count()


def test_average_rerun_stores_the_same_row(spark, sf001, tmp_path):
    avg = reading_ops.global_average(read_table(spark, sf001, "reading_archive"))
    base = str(tmp_path / "avg")
    a = keyed.store_average(spark, avg, base).collect()
    b = keyed.store_average(spark, avg, base).collect()
    assert a == b and len(b) == 1


def test_append_refuses_a_streaming_sink_folder(spark, sf001, tmp_path):
    folder = tmp_path / "sink"
    os.makedirs(folder / "_spark_metadata")
    records = ops.accepted_records(read_table(spark, sf001, "sensor_messages"))
    with pytest.raises(ValueError):
        archive.append_to_archive(spark, records, str(folder))


def test_append_twice_stores_each_record_once(spark, sf001, tmp_path):
    records = ops.accepted_records(read_table(spark, sf001, "sensor_messages"))
    path = str(tmp_path / "archive")
    archive.append_to_archive(spark, records, path)
    n = archive.read_archive(spark, path).count()
    archive.append_to_archive(spark, records, path)
    assert archive.read_archive(spark, path).count() == n


def test_archive_reads_back_by_date(spark, sf001, tmp_path):
    records = ops.accepted_records(read_table(spark, sf001, "sensor_messages"))
    path = str(tmp_path / "archive")
    archive.append_to_archive(spark, records, path)
    since = "2026-06-20 00:00:00"
    got = archive.read_archive(spark, path, since).count()
    expected = archive.read_archive(spark, path).where(F.col("event_date") >= F.lit("2026-06-20").cast("date")).count()
    assert got == expected > 0


def test_approx_daily_sensors_within_five_percent(spark, odd):
    df = read_table(spark, odd, "reading_archive")
    approx = {r.day: r.sensors for r in sensor_jobs.approx_daily_sensors_job(spark, odd).collect()}
    exact = df.where("timestamp is not null and sensor_id is not null").groupBy(
        F.to_date("timestamp").alias("day")).agg(F.countDistinct("sensor_id").alias("n")).collect()
    assert len(approx) == len(exact)
    assert all(abs(approx[r.day] - r.n) <= 0.05 * r.n for r in exact)


def test_temperature_quantiles_rank_rule(spark, odd):
    got = {r.sensor_id: r for r in sensor_jobs.temperature_quantiles_job(spark, odd).collect()}
    rows = read_table(spark, odd, "reading_archive").dropDuplicates(["seq"]).where(
        "sensor_id is not null and temperature is not null").select("sensor_id", "temperature").collect()
    values = {}
    for r in rows:
        values.setdefault(r.sensor_id, []).append(r.temperature)
    assert set(got) == set(values)
    for sensor, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sensor].n == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[sensor][field]]
            assert any(abs(rank - target) <= slack for rank in ranks), (sensor, field)


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(30_000).select(
        F.concat(F.lit("r"), F.floor(F.col("id") / 10)).alias("route_id"), F.col("id").cast("string").alias("vehicle_id"),
        F.lit("2026-06-01").cast("timestamp").alias("timestamp"))
    assert traffic.approx_route_vehicles(rows).where("vehicles <> 10").isEmpty()


@pytest.fixture()
def staged_log(spark, sf001, tmp_path):
    """The log as it is staged when Spark reads it in many parts."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")
    try:
        return stream_jobs.log_files(spark, sf001, str(tmp_path / "staged"))
    finally:
        spark.conf.set(key, before)


def test_a_longer_log_is_staged_in_more_files(spark, sf001, staged_log):
    files = [r["count"] for r in spark.read.parquet(staged_log).groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == read_table(spark, sf001, "sensor_messages").count()
    assert len(files) > stream_jobs.LOG_BATCHES and max(files) < sum(files) / stream_jobs.LOG_BATCHES


def test_log_files_stay_small_when_spark_reads_the_log_in_large_parts(spark, tmp_path):
    rows = spark.range(600_000, numPartitions=1).select(
        F.lit("sensor-data").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id")).alias("timestamp"))
    rows.write.parquet(str(tmp_path / "sensor_messages.parquet"))
    staged = stream_jobs.log_files(spark, str(tmp_path), str(tmp_path / "staged"))
    files = [r["count"] for r in spark.read.parquet(staged).groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 600_000 and max(files) < 1.5 * 100_000
