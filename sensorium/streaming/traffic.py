"""Streaming sliding-window traffic counts, kept in a keyed table updated every trigger.

No watermark is set, so every report counts whatever its lateness; the state
holds one count per (window, route, type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.plans.storage import KeyedTable, path_exists
from sensorium.streaming.runner import run_available

WINDOW_ROW = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def window_counts(positions_stream: DataFrame, length: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    rows = positions_stream.where(F.col("timestamp").isNotNull())
    out = rows.groupBy(F.window("timestamp", length, slide).alias("w"), "route_id", "vehicle_type").agg(
        F.count(F.lit(1)).alias("total_count")
    )
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "route_id", "vehicle_type",
        "total_count",
    )


def run_window_stream(spark: SparkSession, positions_stream: DataFrame, base: str) -> DataFrame:
    """Run over the input available now and return the resolved window counts."""
    table = KeyedTable(spark, f"{base}/windows", ("window_start", "route_id", "vehicle_type"), "version", WINDOW_ROW)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("version", F.lit(batch_id).cast("long")))

    writer = (
        window_counts(positions_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(write)
    )
    run_available(writer)
    if not path_exists(spark, table.path):
        return spark.createDataFrame([], WINDOW_ROW).drop("version")
    return table.read().drop("version")
