"""Lasting tables: ingest outputs under compaction, repeated runs on one target, the daily table."""

import compare
from sensorium.jobs import sensor, streams
from sensorium.operators import readings as ops
from sensorium.sources.tables import read_table
from sensorium.streaming import compaction


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_dashboard_run_again_on_its_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "ingest")
    once = _rows(streams.log_to_dashboard_job(spark, sf001, target=target))
    archived = streams.ingest_fanout_job(spark, sf001, target=target).count()
    assert _rows(streams.log_to_dashboard_job(spark, sf001, target=target)) == once and len(once) == 2
    assert archived == streams.ingest_fanout_job(spark, sf001).count()


def test_daily_table_equals_a_full_computation(spark, odd, tmp_path):
    target = str(tmp_path / "daily")
    for _ in range(2):
        sensor.daily_refresh_job(spark, odd, target=target)
        want = ops.daily_averages(read_table(spark, odd, "reading_archive"))
        assert compare.spark_rows(spark.read.parquet(target).select(*want.columns)) == compare.spark_rows(want)
