"""Streaming form of the archive write: accepted readings to a date-partitioned Parquet folder.

Spark's file sink commits each micro-batch's files in the folder's
`_spark_metadata` log, so a replayed batch is written once and readers see only
committed files.  Such a folder belongs to its stream: batch appends to it are
refused (see `plans.archive.append_to_archive`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators.messages import RECORD_KEY, accepted_records
from sensorium.plans.archive import LOG_ARCHIVE, with_event_date
from sensorium.streaming.runner import run_available, write_files


def archive_rows(messages: DataFrame) -> DataFrame:
    """Accepted log records as archive rows, each record once, with their event date.

    The stream's state keeps every record's key, so copies are dropped at any distance and no record is too late."""
    rows = with_event_date(accepted_records(messages.dropDuplicates(RECORD_KEY)))
    return rows.select(*[f.name for f in LOG_ARCHIVE.fields])


def run_archive_stream(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Archive the log stream available now through the file sink and return the archive read back."""
    run_available(write_files(archive_rows(messages), path, checkpoint, partition_by=("event_date",)))
    return spark.read.schema(LOG_ARCHIVE).parquet(path).select(*[f.name for f in LOG_ARCHIVE.fields])
