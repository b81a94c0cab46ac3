"""Older archives loaded into the archive that the ingest stream writes.

Each load has a batch number of its own below zero, next to the stream's from zero on,
and names its source and the row's identity there in the log position's columns.  It
replaces its own partitions only.  So loads and stream can come in any order, also at
the same time, and running one again adds no reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.time import utc_day
from sensorium.operators.readings import conform_legacy
from sensorium.plans.storage import claim_for_stream, date_layout
from sensorium.streaming import ingest

LEGACY, EARLIER_STREAM = -1, -2


def _load(spark: SparkSession, paths: ingest.IngestPaths, rows: DataFrame, source: str, batch_id: int, key: str) -> None:
    claim_for_stream(spark, paths.archive)
    filled = rows.withColumns({
        "event_date": utc_day("timestamp"), "topic": F.lit(source), "partition": F.lit(None).cast("int"),
        "batch_id": F.lit(batch_id).cast("long")}).select(*ingest.STREAM_ARCHIVE.names)
    ingest.write_batch(spark, date_layout(filled, key=(key,), drop_copies=True), paths.archive, ("event_date", "batch_id"))


def load_legacy(spark: SparkSession, paths: ingest.IngestPaths, legacy: DataFrame) -> None:
    """Bring in the archive in its original layout, each reading id once."""
    rows = conform_legacy(legacy).withColumns({"sensor_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    _load(spark, paths, rows, "legacy_archive", LEGACY, "id")


def load_readings(spark: SparkSession, paths: ingest.IngestPaths, readings: DataFrame) -> None:
    """Bring in the earlier stream job's archive, each arrival (`seq`) once, with its measurements as they are."""
    _load(spark, paths, readings.withColumn("offset", F.col("seq")), "reading_archive", EARLIER_STREAM, "offset")


def daily_sources(archive: DataFrame) -> DataFrame:
    """Per UTC event date of `ingest.archived_rows`: readings by where they came from, and means over all of them."""
    number = F.coalesce("batch_id", F.lit(0))
    return archive.groupBy("event_date").agg(
        F.count(F.when(number == LEGACY, 1)).alias("legacy"), F.count(F.when(number == EARLIER_STREAM, 1)).alias("archived"),
        F.count(F.when(number >= 0, 1)).alias("ingested"), F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"))
