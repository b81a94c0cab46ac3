"""A reading archive in which a few ids are found without reading all of it.

Reading ids are random, so the range of ids in a row group excludes nothing.  Each row
group therefore has a Bloom filter of its ids (or a dictionary, if it is small), and a
search for ids skips the groups that can't hold any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.plans.storage import timestamp_micros

# Ids that a row group's filter is made for, and the share of groups read in vain.
GROUP_IDS = 1_000_000
FALSE_HITS = 0.01


def write_indexed(spark: SparkSession, readings: DataFrame, path: str, **options: str) -> None:
    """Store each arrival once, with a filter of the ids in every row group; `options` go to the Parquet writer."""
    writer = readings.dropDuplicates(["seq"]).write.options(**options)
    settings = {"enabled": "true", "expected.ndv": str(GROUP_IDS), "fpp": str(FALSE_HITS)}
    for name, value in settings.items():
        writer = writer.option(f"parquet.bloom.filter.{name}#id", value)
    with timestamp_micros(spark):
        writer.parquet(path)


def find(spark: SparkSession, path: str, ids: list[str]) -> DataFrame:
    """Every arrival of the reading `ids`, replaced ones included."""
    rows = spark.read.schema(schemas.ARCHIVE).parquet(path)
    return rows.where(F.col("id").isin(sorted(set(ids))))
