"""Streaming form of the batch average: keeps the all-time means current as readings arrive.

Copies with equal `seq` count once (a de-duplication state keyed by `seq`); late
readings count like any other.  The running sums and counts are one global
streaming aggregate; after every trigger the row "0" is published as the new
version of the average table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.plans.keyed import AVERAGE_ROW, store_average
from sensorium.plans.storage import VersionedTable
from sensorium.streaming.runner import run_available


def running_sums(archive_stream: DataFrame) -> DataFrame:
    """Running sums and counts of both metrics, each `seq` counted once, copies at any distance included."""
    unique = archive_stream.dropDuplicates(["seq"])
    return unique.groupBy().agg(
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_n"),
    )


def average_row(sums: DataFrame) -> DataFrame:
    return sums.select(
        F.lit("0").alias("id"),
        F.when(F.col("t_n") > 0, F.col("t_sum") / F.col("t_n")).alias("temperature"),
        F.when(F.col("h_n") > 0, F.col("h_sum") / F.col("h_n")).alias("humidity"),
    )


def run_average_stream(spark: SparkSession, archive_stream: DataFrame, table_base: str, checkpoint: str) -> DataFrame:
    """Run over the input available now and return the stored average row."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_average(spark, average_row(batch), table_base)

    writer = (
        running_sums(archive_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
    )
    run_available(writer)
    table = VersionedTable(spark, table_base, AVERAGE_ROW)
    if table.current_version() is None:
        return spark.createDataFrame([("0", None, None)], AVERAGE_ROW)
    return table.read()
