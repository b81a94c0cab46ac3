"""Small daily summaries of the archive, from which any period is answered.

A summary holds exact counts and two mergeable sketches: one estimates distinct sensors,
the other ranks of temperatures.  New arrivals are summarised on their own and stored
beside the earlier summaries of their days, so no reading is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.time import utc_day
from sensorium.plans.storage import path_exists

# Standard error of distinct sensors: 0.8 %.  Error of a temperature's rank: about 0.4 %.
SENSOR_LOG2_BUCKETS = 14
QUANTILE_K = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SUMMARY = "day date, readings long, temperatures long, sensors binary, quantiles binary, through long"


def add_readings(spark: SparkSession, readings: DataFrame, path: str) -> None:
    """Summarise the arrivals with a greater `seq` than any summarised so far; a second run adds nothing."""
    if path_exists(spark, path):
        readings = readings.where(F.col("seq") > (spark.read.schema(SUMMARY).parquet(path).agg(F.max("through")).first()[0] or -(1 << 63)))
    arrivals = readings.select("seq", "sensor_id", "temperature", utc_day("timestamp").alias("day")).dropDuplicates(["seq"])
    found = arrivals.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("temperatures"),
        F.hll_sketch_agg("sensor_id", SENSOR_LOG2_BUCKETS).alias("sensors"),
        F.kll_sketch_agg_double("temperature", QUANTILE_K).alias("quantiles"), F.max("seq").alias("through"))
    # One file and one commit: a stored summary always covers all arrivals up to its greatest `seq`.
    found.coalesce(1).write.mode("append").parquet(path)


def periods(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Per date with an arrival, figures of that date and the `days` - 1 before it.

    Returns `day, readings, sensors, temperatures, p50, p90, p99`; `sensors` and the
    temperatures at the three ranks are estimates.
    """
    stored = spark.read.schema(SUMMARY).parquet(path).where("day is not null")
    spread = stored.withColumn("own", F.col("day")).withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = spread.groupBy("day").agg(
        F.max(F.col("own") == F.col("day")).alias("has_arrival"), F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors"), F.sum("temperatures").alias("temperatures"),
        F.kll_merge_agg_double("quantiles").alias("sketch"))
    return merged.where("has_arrival").select(
        "day", "readings", "sensors", "temperatures",
        *[F.when(F.col("temperatures") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
