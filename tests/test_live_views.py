"""Live snapshot, snapshot series, hold-last and trailing history on hand-made readings."""

import pytest
from pyspark.sql import functions as F

from fixtures import REWRITE, SEVEN, at, readings
from sensorium import schemas
from sensorium.functions.time import micros_of
from sensorium.operators import live
from sensorium.operators import readings as ops
from sensorium.plans import keyed
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module")
def seven(spark):
    return readings(spark, SEVEN)


def _live(df, as_of):
    t = micros_of(as_of)
    window = ops.current_in_window(df, live.ts_literal(t - t % live.MINUTE), live.ts_literal(t))
    r = live.live_snapshot(window, as_of).first()
    return r.temperature, r.humidity


def test_totals_and_average(seven):
    t = ops.metric_totals(seven).first()
    assert (t.temperature_sum, t.humidity_sum, t.readings) == (175.0, 595.0, 7)
    assert tuple(ops.global_average(seven).first()) == ("0", 25.0, 85.0)


def test_average_of_nothing_is_null(spark, seven):
    assert tuple(ops.global_average(seven.limit(0)).first()) == ("0", None, None)


def test_live_snapshot_before_any_reading_shows_defaults(seven):
    assert _live(seven, at(12, 0, 5)) == (20.0, 80.0)


def test_live_snapshot_takes_newest_and_breaks_ties_by_id(seven):
    assert _live(seven, at(12, 0, 30)) == (28.0, 88.0)


def test_live_snapshot_defaults_each_metric_separately(spark, seven):
    no_humidity = seven.withColumn("humidity", F.lit(None).cast("double"))
    assert _live(no_humidity, at(12, 0, 30)) == (28.0, 80.0)


def test_snapshot_series(spark, seven):
    window = ops.current_in_window(seven, at(12, 0, 0), at(12, 1, 0))
    series = live.snapshot_series(spark, window, at(12, 0, 0), at(12, 1, 0)).orderBy("tick").collect()
    assert [r.temperature for r in series] == [20, 20, 24, 28, 28, 28, 20]


def test_snapshot_series_equals_live_snapshot_at_every_tick(spark, seven):
    start, end = at(11, 59, 0), at(12, 1, 10)
    lo, hi = micros_of(start), micros_of(end)
    window = ops.current_in_window(seven, live.ts_literal(lo - lo % live.MINUTE), live.ts_literal(hi))
    series = live.snapshot_series(spark, window, start, end).orderBy("tick").collect()
    for r in series:
        assert (r.temperature, r.humidity) == _live(seven, r.tick)


def test_hold_last(spark, seven):
    current = ops.current_rows(seven)
    held = live.hold_last(spark, current, at(12, 0, 0), at(12, 1, 0)).orderBy("tick").collect()
    assert [r.temperature for r in held] == [22, 22, 24, 28, 28, 28, 27]


def test_hold_last_with_small_buckets_equals_one_bucket(spark, seven):
    current = ops.current_rows(seven)
    a = live.hold_last(spark, current, at(11, 58, 0), at(12, 2, 0), bucket_seconds=30).orderBy("tick").collect()
    b = live.hold_last(spark, current, at(11, 58, 0), at(12, 2, 0), bucket_seconds=86400).orderBy("tick").collect()
    assert a == b


def test_trailing_history(spark, seven):
    window = ops.current_in_window(seven, at(12, 0, 0), at(12, 1, 0))
    series = live.snapshot_series(spark, window, at(12, 0, 0), at(12, 1, 0))
    hist = {r.tick: r for r in live.trailing_history(series, at(12, 0, 0)).collect()}
    assert hist[at(12, 0, 30)].temperature == [20.0] * 12 + [24.0, 28.0]
    assert len(hist[at(12, 1, 0)].humidity) == 14


def test_trailing_history_across_buckets_equals_one_bucket(spark, seven):
    window = ops.current_in_window(seven, at(11, 59, 0), at(12, 2, 0))
    series = live.snapshot_series(spark, window, at(11, 59, 0), at(12, 2, 0))
    a = live.trailing_history(series, at(11, 59, 0), bucket_seconds=60).orderBy("tick").collect()
    b = live.trailing_history(series, at(11, 59, 0), bucket_seconds=86400).orderBy("tick").collect()
    assert a == b


def test_later_write_replaces_older_time(spark, tmp_path):
    base = str(tmp_path / "metrics")
    keyed.upsert_metrics(spark, readings(spark, SEVEN), base)
    tables = keyed.upsert_metrics(spark, readings(spark, REWRITE), base)
    temp = {r.id: r for r in tables["temperature"].read().collect()}
    assert len(temp) == 7 and temp["c"].value == 29.0
    both = readings(spark, SEVEN + REWRITE)
    after = ops.current_in_window(both, at(12, 0, 0), "9999-12-31 00:00:00")
    assert "c" not in {r.id for r in after.collect()}
    assert tuple(ops.global_average(both).first()) == ("0", 25.5, 85.5)


def test_upsert_is_idempotent_in_any_batches(spark, tmp_path):
    rows = SEVEN + REWRITE
    one = keyed.metric_state(keyed.upsert_metrics(spark, readings(spark, rows), str(tmp_path / "one")))
    base = str(tmp_path / "many")
    for batch in (rows[5:], rows[:3], rows[2:6], rows[5:]):
        tables = keyed.upsert_metrics(spark, readings(spark, batch), base)
    many = keyed.metric_state(tables)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_gauge_bands(spark):
    values = [74.99, 75.0, 89.99, 90.0, 100.0, 100.01, None]
    rows = [(f"r{i}", 1, v, v, at(12, 0, i), i, at(12, 0, i)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.ARCHIVE)
    bands = [r.temperature_band for r in ops.with_gauge_bands(df).orderBy("seq").collect()]
    assert bands == ["normal", "yellow", "yellow", "red", "red", "over", None]


def test_sensor_gaps_across_buckets_equal_one_bucket(spark, sf001):
    df = read_table(spark, sf001, "reading_archive")
    a = sorted(map(tuple, ops.sensor_gaps(df, 300, bucket_seconds=600).collect()))
    b = sorted(map(tuple, ops.sensor_gaps(df, 300, bucket_seconds=10**8).collect()))
    assert a == b and a


def test_window_resolution_without_broadcast_gives_same_rows(spark, odd):
    df = read_table(spark, odd, "reading_archive")
    a = ops.current_in_window(df, "2026-06-10 00:00:00", "2026-06-12 00:00:00")
    b = ops.current_in_window(df, "2026-06-10 00:00:00", "2026-06-12 00:00:00", max_broadcast_rows=0)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert a.count() > 0


def test_instants_keep_fractions_of_a_second(spark):
    rows = readings(spark, [(1, "a", 25.0, 85.0, at(12, 0, 0).replace(microsecond=200_000))])
    assert _live(rows, at(12, 0, 0).replace(microsecond=500_000)) == (25.0, 85.0)
    assert _live(rows, at(12, 0, 0).replace(microsecond=100_000)) == (20.0, 80.0)
    ticks = live.tick_grid(spark, at(12, 0, 0).replace(microsecond=1), at(12, 0, 20)).count()
    assert ticks == 2
