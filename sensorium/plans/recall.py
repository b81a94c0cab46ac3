"""Stored readings from which a faulty sensor can be recalled, all tables at once.

The archive and the keyed tables keep every arrival with its sensor.  Which sensors are
recalled, the daily means and the average row are one small table, and each recall
publishes it anew in one step.  Readers take the archive and the keyed tables without the
sensors that it names, so all tables change in the same moment, and a reading that a
recalled one had replaced is current again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium import schemas
from sensorium.functions.time import utc_day
from sensorium.plans.archive import ARCHIVE_WITH_DATE, with_event_date
from sensorium.plans.storage import VersionedTable, bounded_broadcast, checkpointed, date_layout, newest_per_key, timestamp_micros

STATE = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("readings", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)


class RecallableStore:
    """The tables under `base`; one recall runs at a time."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.archive_path = spark, f"{base}/archive"
        self.state = VersionedTable(spark, f"{base}/state", STATE)

    def create(self, readings: DataFrame) -> None:
        """Store all arrivals of `readings`, equal `seq` once, with no sensor recalled."""
        rows = date_layout(with_event_date(readings), key=("seq",), drop_copies=True)
        with timestamp_micros(self.spark):
            rows.write.partitionBy("event_date").parquet(self.archive_path)
        self._publish(self._days(F.lit(False)), self.spark.createDataFrame([], "sensor_id long"))

    def exists(self) -> bool:
        return self.state.current_version() is not None

    def recalled(self) -> DataFrame:
        return self.state.read().where("part = 'recalled'").select("sensor_id")

    def archive(self) -> DataFrame:
        rows = self.spark.read.schema(ARCHIVE_WITH_DATE).parquet(self.archive_path)
        return rows.join(bounded_broadcast(self.recalled()), "sensor_id", "left_anti").select(*ARCHIVE_WITH_DATE.names)

    def metric(self, name: str) -> DataFrame:
        """The keyed table of one metric: per reading id, the arrival that came last."""
        return newest_per_key(self.archive().select("id", "timestamp", F.col(name).alias("value"), "seq"), ("id",), "seq").drop("seq")

    def daily(self) -> DataFrame:
        return self.state.read().where("part = 'day'").select("day", "readings", *schemas.METRICS)

    def average(self) -> DataFrame:
        return self.state.read().where("part = 'average'").select(F.lit("0").alias("id"), *schemas.METRICS)

    def _days(self, goes: Column) -> DataFrame:
        """Sums and counts of each day, over all arrivals (`all_`) and over those for which `goes` is false (`kept_`)."""
        rows = (self.archive() if self.exists() else self.spark.read.schema(ARCHIVE_WITH_DATE).parquet(self.archive_path)).select(
            utc_day("timestamp").alias("day"), *schemas.METRICS, F.coalesce(goes, F.lit(False)).alias("goes"))
        parts = {"all": F.lit(True), "kept": ~F.col("goes")}
        return checkpointed(rows.groupBy("day").agg(*[
            column for part, chosen in parts.items() for column in (
                F.count(F.when(chosen, 1)).alias(f"{part}_readings"),
                *[F.sum(F.when(chosen, F.col(m))).alias(f"{part}_{m}") for m in schemas.METRICS],
                *[F.count(F.when(chosen, F.col(m))).alias(f"{part}_{m}_n") for m in schemas.METRICS])]))

    def _publish(self, days: DataFrame, recalled: DataFrame) -> None:
        kept = days.where("kept_readings > 0")
        day = kept.select(F.lit("day").alias("part"), "day", F.col("kept_readings").alias("readings"), *[_mean("kept", m).alias(m) for m in schemas.METRICS])
        average = kept.agg(*[F.try_divide(F.sum(f"kept_{m}"), F.sum(f"kept_{m}_n")).alias(m) for m in schemas.METRICS]).withColumn("part", F.lit("average"))
        rows = day.unionByName(average, allowMissingColumns=True).unionByName(recalled.withColumn("part", F.lit("recalled")), allowMissingColumns=True)
        self.state.write(rows.select(*STATE.names).coalesce(1))

    def recall(self, sensor: int) -> DataFrame:
        """Take all arrivals of `sensor` out of every table; returns how each day with one of them changes."""
        days = self._days(F.col("sensor_id") == sensor)
        changed = days.where("all_readings > kept_readings")
        if not changed.isEmpty():
            this = self.spark.createDataFrame([(sensor,)], "sensor_id long")
            self._publish(days, checkpointed(self.recalled().unionByName(this)))
        return changed.select(
            "day", (F.col("all_readings") - F.col("kept_readings")).alias("removed"), F.col("kept_readings").alias("readings"),
            *[_mean(part, m).alias(f"{m}_{when}") for part, when in (("all", "before"), ("kept", "after")) for m in schemas.METRICS])


def _mean(part: str, metric: str) -> Column:
    return F.try_divide(F.col(f"{part}_{metric}"), F.col(f"{part}_{metric}_n"))
