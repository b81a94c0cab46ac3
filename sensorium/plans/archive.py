"""Writes of the reading archive: compaction, migration of the original layout, appends.

Archives are partitioned by `event_date`, the UTC date of the reading's event
time, so a time bound on reads prunes whole folders.  Full rewrites go through
`VersionedTable`, so readers see the old or the new archive, never a mix, and a
rerun publishes the same rows again instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium import schemas
from sensorium.functions.time import instant, utc_day
from sensorium.operators.readings import conform_legacy
from sensorium.plans.storage import VersionedTable, date_layout, owned_by_stream, path_exists, timestamp_micros

ARCHIVE_WITH_DATE = T.StructType(schemas.ARCHIVE.fields + [T.StructField("event_date", T.DateType())])

MIGRATED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)

LOG_ARCHIVE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_day("timestamp"))


def compact_archive(spark: SparkSession, readings: DataFrame, base: str) -> DataFrame:
    """Rewrite an archive with replayed copies removed (one row per `seq`), by event date.

    Returns the new version read back.
    """
    table = VersionedTable(spark, base, ARCHIVE_WITH_DATE)
    rows = date_layout(with_event_date(readings), key=("seq",), drop_copies=True)
    table.write(rows, partition_by=("event_date",))
    return table.read()


def migrate_legacy(spark: SparkSession, legacy: DataFrame, base: str) -> DataFrame:
    """Move the original-layout archive into the reading schema, one row per reading id.

    Replays wrote identical copies under the same id, so copies collapse by id.
    The original system had one implicit sensor, so `sensor_id` is null.
    """
    rows = conform_legacy(legacy).select(
        "id",
        F.lit(None).cast("long").alias("sensor_id"),
        "temperature",
        "humidity",
        "timestamp",
    )
    table = VersionedTable(spark, base, MIGRATED)
    table.write(date_layout(with_event_date(rows), key=("id",), drop_copies=True), partition_by=("event_date",))
    return table.read()


def append_to_archive(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append decoded log records to a date-partitioned archive, each (topic, partition, offset) once.

    Records already in the archive are skipped, so a replayed batch adds nothing;
    only the archive's partitions of the batch's event dates are read for that
    check.  A folder that a stream writes is refused: readers of a file sink follow its
    own log and would never see a batch append, and the ingest stream partitions its
    archive in another way.
    """
    if owned_by_stream(spark, path):
        raise ValueError(f"{path} is owned by a streaming writer; append through its stream instead")
    rows = with_event_date(records).select(*[f.name for f in LOG_ARCHIVE.fields])
    rows = rows.dropDuplicates(["topic", "partition", "offset"])
    if path_exists(spark, path):
        existing = spark.read.schema(LOG_ARCHIVE).parquet(path)
        # The batch's dates are a handful; as literals they prune the archive's folders.
        dates = [row[0] for row in rows.select("event_date").distinct().collect()]
        known = existing.where(F.col("event_date").isin([d for d in dates if d is not None]))
        if None in dates:
            known = known.union(existing.where(F.col("event_date").isNull()))
        rows = rows.join(known.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
        if rows.isEmpty():
            return
    with timestamp_micros(spark):
        date_layout(rows, key=("topic", "partition", "offset")).write.mode("append").partitionBy("event_date").parquet(path)


def read_archive(spark: SparkSession, path: str, since=None) -> DataFrame:
    """Read a date-partitioned log archive, optionally only rows on or after `since`'s UTC date."""
    df = spark.read.schema(LOG_ARCHIVE).parquet(path)
    if since is not None:
        df = df.where(F.col("event_date") >= utc_day(instant(since)))
    # A partition column is read back last; keep the declared column order.
    return df.select(*[f.name for f in LOG_ARCHIVE.fields])
