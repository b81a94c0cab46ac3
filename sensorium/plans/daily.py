"""The lasting daily table: averages per sensor and UTC day, partitioned by day.

A refresh computes only the days that newly archived readings touch, late ones
included, and replaces exactly those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import time as tm
from sensorium.operators import readings as ops
from sensorium.plans.storage import checkpointed, path_exists


def refresh_daily(spark: SparkSession, readings: DataFrame, added: DataFrame, path: str) -> DataFrame:
    """Bring the daily table at `path` up to date with `readings`, of which `added` are new.

    Returns each sensor and day with an added reading, with its count and means before
    and after.  Running it again leaves the table as it is.
    """
    touched = checkpointed(added.where("timestamp is not null").select("sensor_id", tm.utc_day("timestamp").alias("day")).distinct())
    days = [row[0] for row in touched.select("day").distinct().collect()]
    rows = readings.where(tm.utc_day("timestamp").isin(days))
    if days:
        # The plain bounds on the time let the scan skip row groups.
        first, last = tm.instant(f"{min(days)} 00:00:00"), tm.instant(f"{max(days)} 23:59:59.999999")
        rows = rows.where(F.col("timestamp").between(first, last))
    after = checkpointed(ops.daily_averages(rows))
    before = after.limit(0)
    if path_exists(spark, path):
        before = spark.read.schema(after.schema).parquet(path).where(F.col("day").isin(days))
    same = lambda other: F.expr(f"new.sensor_id <=> {other}.sensor_id and new.day = {other}.day")
    changes = touched.alias("new").join(before.alias("old"), same("old"), "left").join(after.alias("now"), same("now")).select(
        "new.sensor_id", "new.day", F.coalesce("old.readings", F.lit(0)).cast("long").alias("readings_before"),
        F.col("old.temperature_avg").alias("temperature_before"), F.col("old.humidity_avg").alias("humidity_before"),
        "now.readings", "now.temperature_avg", "now.humidity_avg")
    changes = checkpointed(changes)
    if days:
        after.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return changes
