"""Streaming jobs, each run over the input available now and read back from its outputs."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import time as tm
from sensorium.operators import health, readings as ops
from sensorium.plans import keyed
from sensorium.plans.storage import child_names, work_dir
from sensorium.sources.kafka import write_messages
from sensorium.sources.tables import read_table, stream_folder, stream_table
from sensorium.streaming import averages, compaction, cutover, ingest, live, pairs, relay, replay, scan, silence, traffic, trips
from sensorium.streaming.runner import run_available


def message_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "message_scan")
    return scan.message_scan(spark, data_dir, f"{base}/out", f"{base}/_checkpoint")


def _ingested(spark: SparkSession, data_dir: str, target: str | None) -> ingest.IngestPaths:
    """Ingest what the log holds beyond the last run on `target`; by default into a new folder."""
    paths = ingest.IngestPaths(target or work_dir(spark, "ingest"))
    ingest.start_ingest(spark, stream_table(spark, data_dir, "sensor_messages"), paths).awaitTermination()
    return paths


def ingest_fanout_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The ingest stream end to end; returns the archive it wrote."""
    paths = _ingested(spark, data_dir, target)
    return ingest.read_outputs(spark, paths)["archive"].select(*ingest.ARCHIVE_COLUMNS)


def reject_replay_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the log, then recover what was rejected for an unknown field; returns the recovered readings."""
    return replay.replay_rejects(spark, _ingested(spark, data_dir, target)).select(*ingest.ARCHIVE_COLUMNS)


def archive_cutover_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Both older archives and the log in one archive at `target`, its average stored as row "0"; returns it by day."""
    paths = _ingested(spark, data_dir, target)
    cutover.load_legacy(spark, paths, read_table(spark, data_dir, "legacy_archive"))
    cutover.load_readings(spark, paths, read_table(spark, data_dir, "reading_archive"))
    archive = ingest.archived_rows(spark, paths)
    keyed.store_average(spark, ops.mean_metrics(archive).select(F.lit("0").alias("id"), *schemas.METRICS), f"{paths.base}/average")
    return cutover.daily_sources(archive)


def fleet_health_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the log into the tables at `target`, then report each sensor from them."""
    stored = ingest.read_outputs(spark, _ingested(spark, data_dir, target))
    return health.fleet_health(stored["archive"], stored["rejects"])


def log_to_dashboard_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """Ingest the log, store the average of the archive it wrote, and return the dashboard's two messages.

    `as_of` defaults to the newest archived time.  Every table lies under `target`,
    so the next run goes on where this one stopped.
    """
    paths = _ingested(spark, data_dir, target)
    stored = ingest.read_outputs(spark, paths)
    average = ops.mean_metrics(stored["archive"]).select(F.lit("0").alias("id"), *schemas.METRICS)
    average = keyed.store_average(spark, average, f"{paths.base}/average")
    at = tm.instant(as_of) if as_of is not None else F.timestamp_micros(F.lit(
        stored["archive"].agg(F.unix_micros(F.max("timestamp"))).first()[0]).cast("long"))
    current = [
        stored[m].where((F.col("timestamp") > tm.utc_minute(at)) & (F.col("timestamp") <= at))
        .agg(F.max_by("value", F.struct("timestamp", "id")).alias(m))
        for m in schemas.METRICS
    ]
    messages = average.select(F.lit("/topic/average").alias("topic"), *schemas.METRICS).unionByName(
        current[0].unionByName(current[1], allowMissingColumns=True).agg(*[F.max(m).alias(m) for m in schemas.METRICS])
        .select(F.lit("/topic/data").alias("topic"), *schemas.METRICS))
    return messages.select("topic", *[F.coalesce(m, F.lit(schemas.METRIC_DEFAULTS[m])).alias(m) for m in schemas.METRICS])


LOG_BATCHES = 3
LOG_FILE_ROWS = 100_000


def log_stream(spark: SparkSession, log: str) -> DataFrame:
    """The files of the folder `log` as a stream of up to `LOG_BATCHES` micro-batches, however many files there are."""
    files = sum(name.endswith(".parquet") for name in child_names(spark, log))
    return stream_folder(spark, log, schemas.ENVELOPE, max_files_per_trigger=max(1, math.ceil(files / LOG_BATCHES)))


def resumed_ingest(spark: SparkSession, log: str, paths: ingest.IngestPaths, between=lambda paths: None) -> None:
    """Ingest the folder `log` in micro-batches, stop after the first, call `between`, and go on.

    A file stream may take the files in any order; the result does not depend on it.
    """
    first = ingest.start_ingest(spark, log_stream(spark, log), paths, trigger={"processingTime": "1 second"})
    while first.isActive and first.lastProgress is None:
        time.sleep(0.1)
    first.stop()
    between(paths)
    ingest.start_ingest(spark, log_stream(spark, log), paths).awaitTermination()


def log_files(spark: SparkSession, data_dir: str, path: str) -> str:
    """The message log as files by broker time, all written by one job.

    A longer log has more files and not larger ones: about `LOG_FILE_ROWS` messages each,
    or fewer if Spark reads the table in more parts than that.
    """
    log = read_table(spark, data_dir, "sensor_messages")
    files = max(LOG_BATCHES, math.ceil(log.count() / LOG_FILE_ROWS), log.rdd.getNumPartitions())
    log.repartitionByRange(files, "timestamp").write.parquet(path)
    return path


def checkpoint_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of an ingest stream that was stopped part-way and resumed."""
    base = work_dir(spark, "checkpoint_resume")
    paths = ingest.IngestPaths(f"{base}/out")
    resumed_ingest(spark, log_files(spark, data_dir, f"{base}/log"), paths)
    return ingest.read_outputs(spark, paths)["archive"].select(*ingest.ARCHIVE_COLUMNS)


def ingest_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed tables as stored, compacted between two micro-batches and at the end."""
    base = work_dir(spark, "ingest_compact")
    paths = ingest.IngestPaths(f"{base}/out")
    resumed_ingest(spark, log_files(spark, data_dir, f"{base}/log"), paths, lambda paths: compaction.compact(spark, paths))
    compaction.compact(spark, paths)
    return compaction.stored_metrics(spark, paths)


def ingest_audit_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Let the log arrive week by week (from Monday, UTC), one micro-batch each, and return the stream's audit table.

    The log is read once to be split by week; each week's rows then land in the folder
    that the stream watches.
    """
    paths = ingest.IngestPaths(target or work_dir(spark, "ingest_audit"))
    log = read_table(spark, data_dir, "sensor_messages")
    # 1970-01-05 was a Monday.
    week = F.floor(F.datediff(tm.utc_day("timestamp"), F.lit("1970-01-05").cast("date")) / 7)
    base = work_dir(spark, "log_weeks")
    split, landing = f"{base}/split", f"{base}/landing"
    log.withColumn("week", week).write.partitionBy("week").parquet(split)
    for number in sorted(int(name.removeprefix("week=")) for name in child_names(spark, split) if name.startswith("week=")):
        spark.read.schema(schemas.ENVELOPE).parquet(f"{split}/week={number}").write.mode("append").parquet(landing)
        ingest.start_ingest(spark, stream_folder(spark, landing, schemas.ENVELOPE), paths).awaitTermination()
    return ingest.read_outputs(spark, paths)["audit"].select("batch_id", *ingest.AUDIT.names[:-1])


def log_relay_job(spark: SparkSession, data_dir: str, clean: str = relay.CLEAN, rejects: str = relay.REJECTS,
                  target: str | None = None) -> DataFrame:
    """Relay the log to a topic of valid readings and one of rejected messages, kept as files, and read both back."""
    base = target or work_dir(spark, "log_relay")
    messages = relay.relayed(stream_table(spark, data_dir, "sensor_messages"), clean, rejects).drop("headers")
    run_available(write_messages(messages, "parquet", f"{base}/_checkpoint", path=f"{base}/topics"))
    return relay.published(spark.read.schema(messages.schema).parquet(f"{base}/topics"))


def vehicle_trips_job(spark: SparkSession, data_dir: str, pause_seconds: int = 3600, target: str | None = None) -> DataFrame:
    """Each vehicle's trips, parted by pauses of more than `pause_seconds`, from its reports as a stream."""
    return trips.run_trips(spark, stream_table(spark, data_dir, "vehicle_positions"), target or work_dir(spark, "vehicle_trips"), pause_seconds)


def metric_pairs_stream_job(spark: SparkSession, data_dir: str, red: float = schemas.BAND_RED, within_seconds: int = 3600,
                            target: str | None = None) -> DataFrame:
    """Red temperatures with the red humidities of the same sensor at most `within_seconds` away, from two streams."""
    series = lambda: stream_table(spark, data_dir, "reading_archive")
    return pairs.run_pairs(spark, series(), series(), target or work_dir(spark, "metric_pairs"), red, within_seconds)


def live_snapshot_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    view = live.LiveMinuteView(spark, work_dir(spark, "live_minutes"))
    view.run_available(stream_table(spark, data_dir, "reading_archive"))
    return view.read()


def silence_alert_stream_job(spark: SparkSession, data_dir: str, threshold_seconds: int = 6 * 3600, target: str | None = None) -> DataFrame:
    """Silences of more than `threshold_seconds` between a sensor's arrivals, or since its last one."""
    base = target or work_dir(spark, "silence_alarms")
    return silence.run_silence_alarms(spark, stream_table(spark, data_dir, "reading_archive"), base, threshold_seconds)


def average_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "average_stream")
    return averages.run_average_stream(
        spark, stream_table(spark, data_dir, "reading_archive"), f"{base}/average", f"{base}/_checkpoint"
    )


def traffic_window_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.run_window_stream(
        spark, stream_table(spark, data_dir, "vehicle_positions"), work_dir(spark, "traffic_window_stream")
    )
