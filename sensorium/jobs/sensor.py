"""Jobs over the reading archive and the original-layout archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import time as tm
from sensorium.functions import wire
from sensorium.operators import live, readings as ops
from sensorium.plans import archive, daily, keyed, lookup, recall, summaries
from sensorium.plans.storage import path_exists, work_dir
from sensorium.sources.kafka import write_messages
from sensorium.sources.tables import archive_scan, read_table, table_path


# Columns the live views need from a current row besides id and seq.
METRIC_COLUMNS = ["timestamp", "temperature", "humidity"]


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_archive")


def archive_scan_job(spark: SparkSession, data_dir: str, since="2026-06-20 00:00:00") -> DataFrame:
    """Archive rows at or after `since` (all rows when `since` is None)."""
    return archive_scan(spark, table_path(data_dir, "reading_archive"), since)


def archive_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive without replayed copies, partitioned by event date; read it back."""
    return archive.compact_archive(spark, _archive(spark, data_dir), work_dir(spark, "archive_compact"))


def conform_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original-layout rows with a real instant in place of the serialized date."""
    return ops.conform_legacy(read_table(spark, data_dir, "legacy_archive"))


def archive_migrate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the original-layout archive, each reading once, into a date-partitioned archive."""
    legacy = read_table(spark, data_dir, "legacy_archive")
    return archive.migrate_legacy(spark, legacy, work_dir(spark, "archive_migrate"))


def project_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_metric(_archive(spark, data_dir), "temperature")


def project_humidity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_metric(_archive(spark, data_dir), "humidity")


def metric_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both keyed metric tables from the archive and return their resolved state."""
    tables = keyed.upsert_metrics(spark, _archive(spark, data_dir), work_dir(spark, "metric_upsert"))
    return keyed.metric_state(tables)


def current_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_rows(_archive(spark, data_dir))


def filter_since_job(spark: SparkSession, data_dir: str, cutoff="2026-06-20 12:00:00") -> DataFrame:
    """Current temperature rows with a time strictly after `cutoff` (resolved before filtering)."""
    rows = ops.current_in_window(_archive(spark, data_dir), cutoff)
    return rows.select("id", "timestamp", F.col("temperature").alias("value"))


def latest_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest temperature and humidity, by (timestamp, id), in the keyed tables."""
    current = ops.current_rows(_archive(spark, data_dir), METRIC_COLUMNS).where(F.col("timestamp").isNotNull())
    best = current.agg(
        *[
            F.max(
                F.when(F.col(m).isNotNull(), ops.newest_struct(F.col("timestamp"), F.col("id"), F.col(m).alias("v")))
            ).alias(m)
            for m in schemas.METRICS
        ]
    )
    pairs = best.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("r")) for m in schemas.METRICS])).alias("p")
    )
    return pairs.select(
        F.col("p.metric").alias("metric"),
        F.col("p.r.tb").alias("id"),
        F.col("p.r.ts").alias("timestamp"),
        F.col("p.r.v").alias("value"),
    )


def live_snapshot_job(spark: SparkSession, data_dir: str, as_of="2026-06-15 12:00:30") -> DataFrame:
    t = tm.micros_of(as_of)
    window = ops.current_in_window(_archive(spark, data_dir), live.ts_literal(t - t % live.MINUTE), live.ts_literal(t))
    return live.live_snapshot(window, as_of)


def sensor_snapshot_job(spark: SparkSession, data_dir: str, as_of="2026-06-15 12:00:30") -> DataFrame:
    t = tm.micros_of(as_of)
    readings = _archive(spark, data_dir)
    window = ops.current_in_window(readings, live.ts_literal(t - t % live.MINUTE), live.ts_literal(t))
    return live.sensor_snapshot(readings, window, as_of)


def _series(spark: SparkSession, data_dir: str, start, end, every: int = 10) -> DataFrame:
    lo, hi = tm.micros_of(start), tm.micros_of(end)
    window = ops.current_in_window(_archive(spark, data_dir), live.ts_literal(lo - lo % live.MINUTE), live.ts_literal(hi))
    return live.snapshot_series(spark, window, start, end, every)


def snapshot_series_job(spark: SparkSession, data_dir: str, start="2026-06-15 00:00:00",
                        end="2026-06-16 00:00:00") -> DataFrame:
    return _series(spark, data_dir, start, end)


def live_feed_job(spark: SparkSession, data_dir: str, start="2026-06-15 12:00:00",
                  end="2026-06-15 12:10:00") -> DataFrame:
    """The live push: the snapshot every 10 seconds and its JSON message."""
    return _series(spark, data_dir, start, end).withColumn("payload", wire.response_payload())


def trailing_history_job(spark: SparkSession, data_dir: str, start="2026-06-15 00:00:00",
                         end="2026-06-16 00:00:00", n: int = 14) -> DataFrame:
    series = _series(spark, data_dir, start, end)
    return live.trailing_history(series, start, n)


def hold_last_job(spark: SparkSession, data_dir: str, start="2026-06-15 00:00:00",
                  end="2026-06-16 00:00:00") -> DataFrame:
    current = ops.current_rows(_archive(spark, data_dir), METRIC_COLUMNS).where(F.col("timestamp").isNotNull())
    return live.hold_last(spark, current, start, end, 10)


def sensor_hold_last_job(spark: SparkSession, data_dir: str, start="2026-06-15 12:00:00",
                         end="2026-06-15 13:00:00") -> DataFrame:
    """Per sensor and minute tick, each metric's newest current reading at or before the tick."""
    current = ops.current_rows(_archive(spark, data_dir), ["sensor_id", *METRIC_COLUMNS])
    return live.hold_last(spark, current, start, end, 60, by=["sensor_id"])


def gauge_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_gauge_bands(_archive(spark, data_dir))


def band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.band_counts(_archive(spark, data_dir))


def metric_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.metric_totals(_archive(spark, data_dir))


def global_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.global_average(_archive(spark, data_dir))


def sensor_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_averages(_archive(spark, data_dir))


def daily_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_averages(_archive(spark, data_dir))


def sensor_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour: readings, means and extremes (between minute and daily views)."""
    return ops.hourly_rollup(_archive(spark, data_dir))


def stale_sensors_job(spark: SparkSession, data_dir: str, as_of="2026-06-15 12:00:00",
                      threshold_seconds: int = 3600) -> DataFrame:
    """Sensors silent for more than `threshold_seconds` at `as_of`."""
    return ops.stale_sensors(_archive(spark, data_dir), tm.instant(as_of), threshold_seconds)


def minute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.minute_summary(_archive(spark, data_dir))


def sensor_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_latest(_archive(spark, data_dir))


def late_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_readings(_archive(spark, data_dir))


def duplicate_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_readings(_archive(spark, data_dir))


def sensor_gaps_job(spark: SparkSession, data_dir: str, threshold_seconds: int = 300) -> DataFrame:
    return ops.sensor_gaps(_archive(spark, data_dir), threshold_seconds)


def gauge_alerts_job(spark: SparkSession, data_dir: str, red: float = schemas.BAND_RED) -> DataFrame:
    return ops.gauge_alerts(_archive(spark, data_dir), red)


def sensor_outliers_job(spark: SparkSession, data_dir: str, width: float = 3.0) -> DataFrame:
    return ops.sensor_outliers(_archive(spark, data_dir), width)


def daily_refresh_job(spark: SparkSession, data_dir: str, since="2026-06-15 12:00:00", target: str | None = None) -> DataFrame:
    """Refresh the daily table at `target` with the readings archived at or after `since`.

    Without a table there, one is first built from the readings archived before.
    """
    readings, target = _archive(spark, data_dir), target or work_dir(spark, "daily")
    new = F.col("ingested_at") >= tm.instant(since)
    if not path_exists(spark, target):
        earlier = readings.where(~new)
        daily.refresh_daily(spark, earlier, earlier, target)
    return daily.refresh_daily(spark, readings, readings.where(new), target)


def approx_daily_sensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_daily_sensors(_archive(spark, data_dir))


def temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.temperature_quantiles(_archive(spark, data_dir))


def average_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch layer: average the whole archive and store it as the row "0"."""
    avg = ops.global_average(_archive(spark, data_dir))
    return keyed.store_average(spark, avg, work_dir(spark, "average_table"))


def legacy_average_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average job over the original-layout archive; copies with equal id count once."""
    legacy = read_table(spark, data_dir, "legacy_archive").dropDuplicates(["id"])
    avg = ops.mean_metrics(legacy).select(F.lit("0").alias("id"), "temperature", "humidity")
    return keyed.store_average(spark, avg, work_dir(spark, "legacy_average_table"))


def average_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average push: the stored averages with the gauge defaults, and their JSON message."""
    stored = average_refresh_job(spark, data_dir)
    filled = stored.select(
        F.coalesce("temperature", F.lit(schemas.TEMPERATURE_DEFAULT)).alias("temperature"),
        F.coalesce("humidity", F.lit(schemas.HUMIDITY_DEFAULT)).alias("humidity"),
    )
    return filled.withColumn("payload", wire.response_payload())


def encode_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ops.arrivals(_archive(spark, data_dir))
    return rows.select("seq", wire.encode_payload().alias("payload"))


def format_wire_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ops.arrivals(_archive(spark, data_dir)).where(F.col("timestamp").isNotNull())
    return rows.select("seq", "timestamp", wire.format_wire_time("timestamp").alias("wire"))


def reading_messages(readings: DataFrame) -> DataFrame:
    """One log message per arrival: key = sensor id digits, value = the JSON payload bytes."""
    rows = ops.arrivals(readings)
    return rows.select(
        "seq",
        F.col("sensor_id").cast("string").cast("binary").alias("key"),
        wire.encode_payload().cast("binary").alias("value"),
        F.lit(schemas.TOPIC).alias("topic"),
    )


def reading_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived readings as log messages (to a Parquet log folder) and read them back."""
    out = work_dir(spark, "reading_publish")
    write_messages(reading_messages(_archive(spark, data_dir)), "parquet", path=out)
    return spark.read.parquet(out)


def stream_preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first `n` arrivals by `seq`, as the stream job's console preview shows them."""
    return first_arrivals(_archive(spark, data_dir), n)


def first_arrivals(readings: DataFrame, n: int = 10) -> DataFrame:
    """The `n` arrivals with the smallest `seq`, copies once.

    A top-k by `seq` keeps `k` rows per task and merges them, with no shuffle of
    the archive.  Copies share a `seq`, so `k` doubles until the top rows hold `n`
    distinct arrivals or the whole table.
    """
    k = n
    while True:
        top = readings.orderBy("seq").limit(k)
        stats = top.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("arrivals")).first()
        if stats["arrivals"] >= n or stats["rows"] < k:
            return top.dropDuplicates(["seq"]).orderBy("seq").limit(n)
        k *= 2


def reading_lookup_job(spark: SparkSession, data_dir: str, ids: list[str] | None = None, target: str | None = None) -> DataFrame:
    """All arrivals of a few reading ids, by default the ten least, found by the index of a stored archive."""
    readings, path = _archive(spark, data_dir), target or work_dir(spark, "indexed_archive")
    if not path_exists(spark, path):
        lookup.write_indexed(spark, readings, path)
    if ids is None:
        ids = [row.id for row in readings.groupBy("id").agg(F.lit(1)).orderBy("id").limit(10).collect()]
    return lookup.find(spark, path, ids)


def period_sketches_job(spark: SparkSession, data_dir: str, days: int = 7, target: str | None = None) -> DataFrame:
    """Fleet figures of the `days` up to each date, from daily summaries that are brought up to date first."""
    path = target or work_dir(spark, "daily_summaries")
    summaries.add_readings(spark, _archive(spark, data_dir), path)
    return summaries.periods(spark, path, days)


def sensor_recall_job(spark: SparkSession, data_dir: str, sensor: int | None = None, target: str | None = None) -> DataFrame:
    """Recall a sensor, by default the one with the most arrivals, from the tables at `target`.

    Without tables there, they are first made from the archive.
    """
    readings = _archive(spark, data_dir)
    store = recall.RecallableStore(spark, target or work_dir(spark, "recallable"))
    if not store.exists():
        store.create(readings)
    if sensor is None:
        arrivals = ops.arrivals(readings.select("seq", "sensor_id")).where("sensor_id is not null").groupBy("sensor_id").count()
        busiest = arrivals.orderBy(F.desc("count"), "sensor_id").first()
        sensor = busiest.sensor_id if busiest else None
    return store.recall(sensor)
