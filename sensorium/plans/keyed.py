"""The serving tables: per-metric tables keyed by reading id, and the average table.

Each metric table is a `KeyedTable` whose arrival order is `seq` (or, from the
log, the record's broker time, partition and offset).  The average table holds
the single row with id "0"; each refresh publishes a new version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium import schemas
from sensorium.plans.storage import KeyedTable, VersionedTable

METRIC_ROW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("seq", T.LongType()),
    ]
)

AVERAGE_ROW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)


def metric_tables(spark: SparkSession, base: str) -> dict[str, KeyedTable]:
    return {m: KeyedTable(spark, f"{base}/{m}", ("id",), "seq", METRIC_ROW) for m in schemas.METRICS}


def upsert_metrics(spark: SparkSession, readings: DataFrame, base: str) -> dict[str, KeyedTable]:
    """Write each arrival's `(id, timestamp, value, seq)` into the temperature and humidity tables.

    Replayed copies (equal `seq`) are written as they come: resolution on read
    keeps one row per id anyway, so dropping them first would only add a shuffle.
    """
    tables = metric_tables(spark, base)
    for metric, table in tables.items():
        table.upsert(readings.select("id", "timestamp", F.col(metric).alias("value"), "seq"))
    return tables


def metric_state(tables: dict[str, KeyedTable]) -> DataFrame:
    """Both tables' resolved state as `(metric, id, timestamp, value)`."""
    parts = [
        t.read().select(F.lit(m).alias("metric"), "id", "timestamp", "value") for m, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_average(spark: SparkSession, average: DataFrame, base: str) -> DataFrame:
    """Publish the one-row average as the new version of the average table; returns it read back."""
    table = VersionedTable(spark, base, AVERAGE_ROW)
    table.write(average.select("id", "temperature", "humidity").coalesce(1))
    return table.read()


def read_average(spark: SparkSession, base: str) -> DataFrame:
    return VersionedTable(spark, base, AVERAGE_ROW).read()
