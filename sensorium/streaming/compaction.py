"""Maintenance of the tables that the ingest stream writes.

The stream leaves small files with every micro-batch.  Compaction folds those of
finished micro-batches together: archived readings by event date, each keyed table to
one row per reading id.  A folded table is published in one step under the number of
the last micro-batch it covers, and readers take later micro-batches from the stream's
own folders.  So they see the state before or after a compaction, never a mix, and the
stream may run on meanwhile.

Folded rows keep their arrival order, so a replaced record that comes in later never
wins.  Folders that a fold has replaced stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.plans.storage import date_layout, newest_per_key
from sensorium.streaming import ingest


def compact(spark: SparkSession, paths: ingest.IngestPaths) -> None:
    """Fold all micro-batches that have finished since the last compaction.

    The archive's older files are left as they are; only new ones are rewritten.
    """
    # The audit row is the last thing that a micro-batch writes.
    through = ingest.read_outputs(spark, paths)["audit"].agg(F.max("batch_id")).first()[0]
    if through is None:
        return
    archive = ingest.folded(spark, paths.archive, ingest.STREAM_ARCHIVE)
    since = next((number for number, _ in archive.versions()), -1)
    if since < through:
        rows = ingest.read_batches(spark, paths.archive, ingest.STREAM_ARCHIVE, since, through)
        archive.write(date_layout(rows, key=("topic", "partition", "offset")), ("event_date",), number=through)
    for table in ingest.metric_log_tables(spark, paths).values():
        target = ingest.folded(spark, table.path, ingest.LOG_METRIC_ROW)
        if next((number for number, _ in target.versions()), -1) < through:
            rows = ingest.stored_rows(spark, table.path, ingest.LOG_METRIC_ROW, cumulative=False)
            target.write(newest_per_key(rows.where(F.col("batch_id") <= through), ("id",), "arrival"), number=through)


def stored_metrics(spark: SparkSession, paths: ingest.IngestPaths) -> DataFrame:
    """`(metric, id, timestamp, value)` of both keyed tables as stored, replaced rows included."""
    parts = [ingest.stored_rows(spark, table.path, ingest.LOG_METRIC_ROW, cumulative=False).select(
        F.lit(metric).alias("metric"), "id", "timestamp", "value") for metric, table in ingest.metric_log_tables(spark, paths).items()]
    return parts[0].unionByName(parts[1])
