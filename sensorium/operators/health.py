"""Which devices need repair, from the tables that the ingest stream stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fleet_health(archive: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per sensor (null is its own row): readings, resends, rejected messages, main fault, last reading and means.

    `resent` counts the readings beyond their distinct ids.  `main_fault` is the most
    frequent reason for rejection, of equally frequent ones the first in code-point order.
    """
    # Counted per id first, so a busy sensor's ids are combined in all tasks.
    ids = archive.groupBy("sensor_id", "id").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"),
        *[F.sum(m).alias(m) for m in ("temperature", "humidity")], *[F.count(m).alias(f"{m}_n") for m in ("temperature", "humidity")])
    read = ids.groupBy("sensor_id").agg(
        F.sum("n").alias("readings"), (F.sum("n") - F.count(F.lit(1))).alias("resent"), F.max("last").alias("last_reading"),
        *[F.try_divide(F.sum(m), F.sum(f"{m}_n")).alias(m) for m in ("temperature", "humidity")])
    faults = rejects.groupBy("sensor_id", "reason").agg(F.count(F.lit(1)).alias("n")).groupBy("sensor_id").agg(
        F.sum("n").alias("rejected"), F.min(F.struct(-F.col("n"), "reason")).alias("main"))
    both = read.alias("r").join(faults.alias("f"), F.expr("r.sensor_id <=> f.sensor_id"), "full")
    return both.select(
        F.coalesce("r.sensor_id", "f.sensor_id").alias("sensor_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("readings", "resent", "rejected")],
        F.col("main.reason").alias("main_fault"), "last_reading", "temperature", "humidity")
