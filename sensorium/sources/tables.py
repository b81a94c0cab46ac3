"""Batch and streaming readers of the Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium import schemas
from sensorium.functions.time import instant, utc_day


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` as a file stream with its declared schema, be it one file or a folder of files.

    A Parquet file stream takes a plain path for a folder.  As a pattern that only the
    table's own name matches, it may be either.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in `path`, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def archive_scan(spark: SparkSession, path: str, since=None, schema: T.StructType | None = None) -> DataFrame:
    """Read a reading archive, optionally only readings at or after `since` (UTC).

    `path` is a Parquet file or a folder; `schema` declares its columns (for a
    single file the reading-archive schema is the default).  `since` is pushed to
    the Parquet scan.  When the archive is partitioned by `event_date`, the
    matching date bound prunes whole partitions too.
    """
    if schema is None and path.endswith(".parquet"):
        schema = schemas.ARCHIVE
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if since is None:
        return df
    since_col = instant(since)
    cond = F.col("timestamp") >= since_col
    if "event_date" in df.columns:
        cond = cond & (F.col("event_date") >= utc_day(since_col))
    return df.where(cond)
