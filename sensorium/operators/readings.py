"""Operators over decoded readings: arrivals, current rows, projections and aggregates.

Vocabulary:

* An **arrival** is one archived row; rows with equal `seq` are identical copies of
  one arrival, written twice by a replayed micro-batch.
* The **current row** of a reading id is its arrival with the greatest `seq`: later
  writes replace earlier ones, whatever their event time.

Per-sensor aggregates first drop copies by `seq` (a shuffle on an evenly spread
key), then aggregate with a map-side partial phase, so a sensor that sends a large
share of all readings is combined inside each task before its one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import time as tm
from sensorium.functions.bands import gauge_band
from sensorium.plans.storage import BROADCAST_ROW_LIMIT, bounded_broadcast, checkpointed, has_at_most, newest_per_key


def arrivals(readings: DataFrame) -> DataFrame:
    """One row per arrival: copies with equal `seq` kept once."""
    return readings.dropDuplicates(["seq"])


def current_rows(readings: DataFrame, columns=None) -> DataFrame:
    """One row per reading id: its arrival with the greatest `seq`.

    `columns` (besides `id` and `seq`) limits what is carried through the shuffle;
    by default every column is kept unchanged.
    """
    if columns is not None:
        readings = readings.select("id", "seq", *[c for c in columns if c not in ("id", "seq")])
    return newest_per_key(readings, "id", "seq")


def current_in_window(readings: DataFrame, after, until=None, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Current rows whose timestamp lies in (`after`, `until`], or anywhere later than `after` without `until`.

    Only rows with an id have a current row.

    Keys are resolved before the time filter, so a replaced row never comes back:
    a row in the window is kept only if no later arrival of its id exists anywhere
    in the archive.  When a bounded count shows the window's ids are few, they are
    broadcast and the archive's `(id, seq)` columns are semi-joined map-side, so
    the archive itself is never shuffled.  Otherwise every id is resolved in one
    shuffle and the window is filtered afterwards.
    """
    ts = F.col("timestamp")
    window = ts > tm.instant(after)
    if until is not None:
        window = window & (ts <= tm.instant(until))
    readings = readings.where(F.col("id").isNotNull())
    in_window = readings.where(window)
    ids = in_window.select("id").distinct()
    if not has_at_most(ids, max_broadcast_rows):
        return current_rows(readings).where(window)
    newest = (
        readings.select("id", "seq")
        .join(F.broadcast(ids), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("seq").alias("_newest_seq"))
    )
    return (
        in_window.join(newest, "id")
        .where(F.col("seq") == F.col("_newest_seq"))
        .drop("_newest_seq")
        .dropDuplicates(["id"])
    )


def project_metric(readings: DataFrame, metric: str) -> DataFrame:
    """The series of one metric: `(id, timestamp, value, seq)`, one row per arrival."""
    return arrivals(readings).select("id", "timestamp", F.col(metric).alias("value"), "seq")


MAX_INSTANT_MILLIS = (2**63 - 1) // 1000


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Original-layout rows to `(id, temperature, humidity, timestamp)`.

    The serialized date structure is replaced by the instant of its `time` field
    (epoch milliseconds, kept); its other fields are ignored.
    """
    ms = F.col("timestamp.time")
    # Beyond these, the instant's microseconds don't fit 64 bits.
    in_range = ms.between(-MAX_INSTANT_MILLIS, MAX_INSTANT_MILLIS)
    return legacy.select(
        "id", "temperature", "humidity", F.when(in_range, F.timestamp_millis(ms)).alias("timestamp")
    )


def with_gauge_bands(readings: DataFrame, yellow=schemas.BAND_YELLOW, red=schemas.BAND_RED,
                     top=schemas.BAND_TOP) -> DataFrame:
    """Each arrival with the gauge zone of both metrics."""
    return arrivals(readings).select(
        "seq",
        "temperature",
        gauge_band("temperature", yellow, red, top).alias("temperature_band"),
        "humidity",
        gauge_band("humidity", yellow, red, top).alias("humidity_band"),
    )


def _grouped(df: DataFrame, by) -> "object":
    return df.groupBy(*by) if by else df.groupBy()


def metric_totals(readings: DataFrame, by=()) -> DataFrame:
    """Sums and counts of both metrics over all arrivals."""
    return _grouped(arrivals(readings), by).agg(
        F.sum("temperature").alias("temperature_sum"),
        F.sum("humidity").alias("humidity_sum"),
        F.count(F.lit(1)).alias("readings"),
        F.count("temperature").alias("temperature_count"),
        F.count("humidity").alias("humidity_count"),
    )


def mean_metrics(rows: DataFrame, by=()) -> DataFrame:
    """Means of the non-null temperatures and humidities of `rows` (no de-duplication)."""
    return _grouped(rows, by).agg(
        F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity")
    )


def global_average(readings: DataFrame) -> DataFrame:
    """The all-time mean of both metrics over all arrivals, tagged with id "0"."""
    return mean_metrics(arrivals(readings)).select(F.lit("0").alias("id"), "temperature", "humidity")


def sensor_averages(readings: DataFrame) -> DataFrame:
    """All-time means per sensor (null is its own group) and the sensor's arrival count."""
    return arrivals(readings).groupBy("sensor_id").agg(
        F.avg("temperature").alias("temperature"),
        F.avg("humidity").alias("humidity"),
        F.count(F.lit(1)).alias("readings"),
    )


def daily_averages(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC event day: count, mean, minimum and maximum of both metrics."""
    rows = arrivals(readings).where(F.col("timestamp").isNotNull()).withColumn("day", tm.utc_day("timestamp"))
    return rows.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("temperature_avg"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        F.avg("humidity").alias("humidity_avg"),
        F.min("humidity").alias("humidity_min"),
        F.max("humidity").alias("humidity_max"),
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of event time: count, mean, minimum and maximum of both metrics."""
    rows = arrivals(readings).where(F.col("timestamp").isNotNull()).withColumn("hour", tm.utc_hour("timestamp"))
    return rows.groupBy("sensor_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("temperature_avg"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        F.avg("humidity").alias("humidity_avg"),
        F.min("humidity").alias("humidity_min"),
        F.max("humidity").alias("humidity_max"),
    )


def stale_sensors(readings: DataFrame, as_of, threshold_seconds: int = 3600) -> DataFrame:
    """Sensors whose newest current reading at or before `as_of` is older than the threshold.

    `last_seen` is null for a sensor with no timed reading by then; such a sensor
    is stale too.  `silent_seconds` is as_of minus last_seen in whole seconds.
    """
    as_of_col = tm.instant(as_of)
    rows = current_rows(readings, ["sensor_id", "timestamp"]).where(F.col("sensor_id").isNotNull())
    seen = rows.groupBy("sensor_id").agg(
        F.max(F.when(F.col("timestamp") <= as_of_col, F.col("timestamp"))).alias("last_seen")
    )
    silent = tm.whole_seconds_between(as_of_col, F.col("last_seen"))
    out = seen.select("sensor_id", "last_seen", silent.alias("silent_seconds"))
    apart = F.unix_micros(as_of_col) - F.unix_micros(F.col("last_seen"))
    return out.where(F.col("last_seen").isNull() | (apart > F.lit(threshold_seconds * 1_000_000)))


def band_counts(readings: DataFrame) -> DataFrame:
    """Arrivals per sensor, metric and gauge zone (null bands left out)."""
    rows = arrivals(readings).select(
        "sensor_id",
        F.explode(
            F.array(
                F.struct(F.lit("temperature").alias("metric"), gauge_band("temperature").alias("band")),
                F.struct(F.lit("humidity").alias("metric"), gauge_band("humidity").alias("band")),
            )
        ).alias("mb"),
    ).select("sensor_id", "mb.metric", "mb.band")
    return rows.where(F.col("band").isNotNull()).groupBy("sensor_id", "metric", "band").agg(
        F.count(F.lit(1)).alias("readings")
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC event day: arrivals, those archived after their minute ended, worst delay."""
    rows = arrivals(readings).where(F.col("timestamp").isNotNull())
    minute_end = F.timestamp_micros(F.unix_micros(tm.utc_minute("timestamp")) + F.lit(60_000_000))
    return (
        rows.withColumn("day", tm.utc_day("timestamp"))
        .groupBy("sensor_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("ingested_at") > minute_end, 1)).alias("late"),
            F.max(tm.whole_seconds_between("ingested_at", "timestamp")).alias("max_delay_seconds"),
        )
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading ids with two or more arrivals, their seq range and whether the values changed.

    Copies are dropped by grouping on (id, seq), then arrivals are grouped by id.
    Both steps aggregate map-side first, so an id written very many times is
    combined inside each task instead of landing whole in one.
    """
    values = F.struct("sensor_id", "temperature", "humidity", "timestamp")
    per_arrival = readings.groupBy("id", "seq").agg(F.first(values).alias("v"))
    return (
        per_arrival.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("v").alias("_lo"),
            F.max("v").alias("_hi"),
        )
        .where(F.col("arrivals") >= 2)
        .select("id", "arrivals", "first_seq", "last_seq", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"))
    )


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of temperature per sensor, with the exact count.

    `percentile_approx` merges per-task sketches, so a busy sensor is summarised
    inside each task before the shuffle.  Its rank error is at most n / accuracy.
    """
    rows = arrivals(readings).where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sensor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_daily_sensors(readings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct sensors per UTC day; the sketch counts small groups exactly."""
    rows = readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull())
    return rows.groupBy(tm.utc_day("timestamp").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", log2_buckets)).alias("sensors")
    )


def newest_struct(ts: Column, tiebreak: Column, *values: Column) -> Column:
    """A struct ordered by (timestamp, tiebreak) so that `max` picks the newest row."""
    return F.struct(ts.alias("ts"), tiebreak.alias("tb"), *values)


def latest_metric_values(rows: DataFrame, by=()) -> DataFrame:
    """Per group, each metric's value from the row with the greatest (timestamp, id) and a non-null value."""
    aggs = [
        F.max(
            F.when(
                F.col(m).isNotNull(), newest_struct(F.col("timestamp"), F.col("id"), F.col(m).alias("v"))
            )
        ).alias(f"_{m}")
        for m in schemas.METRICS
    ]
    out = _grouped(rows, by).agg(*aggs)
    return out.select(*by, *[F.col(f"_{m}.v").alias(m) for m in schemas.METRICS])


def sensor_latest(readings: DataFrame) -> DataFrame:
    """Each sensor's newest current reading by (timestamp, id), nulls kept."""
    rows = current_rows(readings, ["sensor_id", "timestamp", "temperature", "humidity"]).where(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    best = rows.groupBy("sensor_id").agg(
        F.max(newest_struct(F.col("timestamp"), F.col("id"), F.col("temperature"), F.col("humidity"))).alias("_r")
    )
    return best.select(
        "sensor_id",
        F.col("_r.tb").alias("id"),
        F.col("_r.ts").alias("timestamp"),
        F.col("_r.temperature").alias("temperature"),
        F.col("_r.humidity").alias("humidity"),
    )


def minute_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC minute of current rows: count, newest values, and maxima."""
    rows = current_rows(readings, ["sensor_id", "timestamp", "temperature", "humidity"]).where(
        F.col("timestamp").isNotNull()
    )
    out = rows.groupBy("sensor_id", tm.utc_minute("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(newest_struct(F.col("timestamp"), F.col("id"), F.col("temperature"), F.col("humidity"))).alias("_r"),
        F.max("temperature").alias("temperature_max"),
        F.max("humidity").alias("humidity_max"),
    )
    return out.select(
        "sensor_id",
        "minute",
        "readings",
        F.col("_r.temperature").alias("temperature_last"),
        F.col("_r.humidity").alias("humidity_last"),
        "temperature_max",
        "humidity_max",
    )


def gauge_alerts(readings: DataFrame, red: float = schemas.BAND_RED, bucket_seconds: int = 3600) -> DataFrame:
    """Periods in which a metric of a sensor stayed at or above `red`, from current rows by (timestamp, id).

    Readings of one alert have equally many lower readings before them.  That count is
    taken inside time buckets first and then summed over the small per-bucket table,
    so a busy sensor's timeline is never sorted in one task.
    """
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in schemas.METRICS])
    rows = (
        current_rows(readings, ["sensor_id", "timestamp", *schemas.METRICS])
        .where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("sensor_id", "id", "timestamp", F.inline(values))
        .where(F.col("value").isNotNull())
        .withColumn("_bucket", tm.floor_to("timestamp", bucket_seconds))
    )
    bucket = ["sensor_id", "metric", "_bucket"]
    lower = F.count(F.when(F.col("value") < red, 1))
    counted = rows.withColumn("_lower", lower.over(Window.partitionBy(*bucket).orderBy("timestamp", "id")))
    at = F.struct("timestamp", "id")
    runs = counted.where(F.col("value") >= red).groupBy(*bucket, "_lower").agg(
        F.min(at).alias("_first"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("readings"), F.max("value").alias("peak"))
    earlier = Window.partitionBy("sensor_id", "metric").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.groupBy(*bucket).agg(F.max("_lower").alias("_all")).select(
        *bucket, F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    alerts = runs.join(before, bucket).groupBy("sensor_id", "metric", (F.col("_before") + F.col("_lower")).alias("_run")).agg(
        F.min("_first").alias("_first"), F.max("ended").alias("ended"), F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
    return alerts.select("sensor_id", "metric", F.col("_first.id").alias("first_id"), F.col("_first.timestamp").alias("started"),
                         "ended", "readings", "peak")


def sensor_outliers(readings: DataFrame, width: float = 3.0) -> DataFrame:
    """Current readings that lie more than `width` sample deviations off their own sensor's mean, per metric."""
    # The count, the usual values and the comparison all read the resolved rows.
    rows = checkpointed(current_rows(readings, ["sensor_id", "timestamp", *schemas.METRICS]).where(F.col("sensor_id").isNotNull()))
    usual = rows.groupBy("sensor_id").agg(*[
        F.struct(F.avg(m).alias("mean"), F.stddev_samp(m).alias("deviation"), (F.min(m) < F.max(m)).alias("varies")).alias(f"_{m}")
        for m in schemas.METRICS])
    # One row per sensor; if they are too many to broadcast, adaptive execution splits busy sensors.
    judged = rows.join(bounded_broadcast(usual), "sensor_id").select("sensor_id", "id", "timestamp", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_{m}").alias("usual"))
        for m in schemas.METRICS])))
    far = F.abs(F.col("value") - F.col("usual.mean")) > width * F.col("usual.deviation")
    return judged.where(F.col("usual.varies") & far).select(
        "sensor_id", "metric", "id", "timestamp", "value", "usual.mean", "usual.deviation")


def sensor_gaps(readings: DataFrame, threshold_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Silences longer than `threshold_seconds` between a sensor's consecutive distinct readings.

    A single sensor may send a large share of all rows, so its timeline is not
    sorted in one task: timestamps are bucketed by `bucket_seconds`, gaps inside a
    bucket come from a window over (sensor, bucket), and gaps across buckets come
    from a window over the small per-bucket first/last table.
    """
    rows = (
        current_rows(readings, ["sensor_id", "timestamp"])
        .where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("sensor_id", "timestamp")
        .withColumn("_bucket", tm.floor_to("timestamp", bucket_seconds))
        .distinct()
    )
    inner_w = Window.partitionBy("sensor_id", "_bucket").orderBy("timestamp")
    framed = rows.select("sensor_id", "_bucket", "timestamp", F.lag("timestamp").over(inner_w).alias("_prev"))
    inner = framed.where(F.col("_prev").isNotNull()).select(
        "sensor_id", F.col("_prev").alias("gap_start"), F.col("timestamp").alias("gap_end")
    )
    # Bucket spans come from the same windowed rows, so the bucket shuffle is shared.
    spans = framed.groupBy("sensor_id", "_bucket").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    outer_w = Window.partitionBy("sensor_id").orderBy("_bucket")
    outer = spans.select(
        "sensor_id", F.lag("last").over(outer_w).alias("gap_start"), F.col("first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gaps = inner.unionByName(outer).withColumn("gap_seconds", tm.whole_seconds_between("gap_end", "gap_start"))
    apart = F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start"))
    return gaps.where(apart > F.lit(threshold_seconds * 1_000_000)).select("sensor_id", "gap_start", "gap_end", "gap_seconds")
