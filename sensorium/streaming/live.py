"""Streaming live view: per sensor and UTC minute, the newest values, updated as readings arrive.

A reading id can be written again later with other values; its newest arrival
(greatest `seq`) replaces the old one, possibly in another minute.  So the view
is kept by two chained streams, each exactly once through its checkpoint:

1. **Current rows.**  A streaming aggregation keyed by id keeps, in the state
   store, the id's newest arrival and the set of (sensor, minute) groups its
   arrivals ever touched.  Each trigger emits the ids that changed; for each of
   their groups a membership event is appended to an events folder, marking the
   id present in the group of its newest arrival and absent from the others.
2. **Minute groups.**  A streaming aggregation keyed by (sensor, minute, a hash
   bucket of the reading id) keeps the membership events of that slice of the
   group.  An id always falls in the same bucket, so for every slice touched by
   a trigger, array functions pick each id's newest event and, among the ids
   present, the newest (timestamp, id) value of each metric.  The slices are
   upserted into a keyed table, and the view takes the newest value over a
   minute's slices with an ordinary (partial/final) aggregate.  The buckets keep
   the state of a busy sensor's minute spread over many keys; everything runs in
   the JVM.

No watermark is set, so no reading is dropped for lateness.  Readings without a
time or on second :00 never show, but their arrival still replaces older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.functions import time as tm
from sensorium.plans.storage import KeyedTable, path_exists

EVENTS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("minute_us", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

NEWEST = T.StructType(
    [T.StructField("ts", T.LongType()), T.StructField("id", T.StringType()), T.StructField("v", T.DoubleType())]
)

GROUP_OUT = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("minute_us", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("temperature", NEWEST),
        T.StructField("humidity", NEWEST),
        T.StructField("present", T.BooleanType()),
    ]
)

VIEW_ROW = T.StructType(GROUP_OUT.fields + [T.StructField("version", T.LongType())])


def current_row_changes(archive_stream: DataFrame) -> DataFrame:
    """Per reading id: its newest arrival and every (sensor, minute) group of its arrivals.

    The id index keeps every id, so a rewrite replaces its reading at any distance.
    """
    ts = F.col("timestamp")
    minute_us = F.unix_micros(tm.utc_minute(ts))
    return archive_stream.groupBy("id").agg(
        F.max(F.struct("seq", "sensor_id", "timestamp", "temperature", "humidity")).alias("cur"),
        F.collect_set(F.struct(F.col("sensor_id"), minute_us.alias("minute_us"))).alias("groups"),
    )


def membership_events(changes: DataFrame) -> DataFrame:
    """Events that place each changed id in its newest group and take it out of the others."""
    cur = F.col("cur")
    cur_minute = F.unix_micros(tm.utc_minute(cur.timestamp))
    visible = cur.timestamp.isNotNull() & (tm.utc_minute(cur.timestamp) != cur.timestamp)
    g = changes.select("id", "cur", F.explode("groups").alias("g")).where(F.col("g.minute_us").isNotNull())
    here = g.g.sensor_id.eqNullSafe(cur.sensor_id) & (g.g.minute_us == cur_minute)
    return g.select(
        F.col("g.sensor_id").alias("sensor_id"),
        F.col("g.minute_us").alias("minute_us"),
        "id",
        cur.seq.alias("seq"),
        F.coalesce(here & visible, F.lit(False)).alias("present"),
        F.unix_micros(cur.timestamp).alias("ts_us"),
        cur.temperature.alias("temperature"),
        cur.humidity.alias("humidity"),
    )


def group_values(events: DataFrame, buckets: int = 16) -> DataFrame:
    """Per (sensor, minute, id bucket): each metric's newest visible (timestamp, id, value) and
    whether any member is visible."""
    keyed = events.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    collected = keyed.groupBy("sensor_id", "minute_us", "bucket").agg(
        F.collect_list(F.struct("id", "seq", "present", "ts_us", "temperature", "humidity")).alias("_events")
    )
    by_id_newest_first = F.array_sort(
        "_events",
        lambda a, b: F.when(a.id < b.id, -1)
        .when(a.id > b.id, 1)
        .when(a.seq > b.seq, -1)
        .when(a.seq < b.seq, 1)
        .otherwise(0),
    )
    staged = collected.select("sensor_id", "minute_us", "bucket", by_id_newest_first.alias("_sorted"))
    newest = F.filter(
        "_sorted", lambda e, i: F.when(i == 0, F.lit(True)).otherwise(F.col("_sorted")[i - 1].id != e.id)
    )
    members = F.filter(newest, lambda e: e.present)

    def value(metric: str):
        candidates = F.filter(members, lambda e: e[metric].isNotNull())
        best = F.array_max(F.transform(candidates, lambda e: F.struct(e.ts_us.alias("ts"), e.id.alias("id"), e[metric].alias("v"))))
        return best.alias(metric)

    return staged.select(
        "sensor_id", "minute_us", "bucket", value("temperature"), value("humidity"),
        (F.size(members) > 0).alias("present"),
    )


class LiveMinuteView:
    """Folders and streams of the streaming live view."""

    def __init__(self, spark: SparkSession, base: str, buckets: int = 16):
        self.spark = spark
        self.base = base.rstrip("/")
        self.buckets = buckets
        self.events = f"{self.base}/events"
        self.table = KeyedTable(
            spark, f"{self.base}/minutes", ("sensor_id", "minute_us", "bucket"), "version", VIEW_ROW
        )

    def changes_writer(self, archive_stream: DataFrame):
        def write(batch: DataFrame, batch_id: int) -> None:
            membership_events(batch).write.mode("append").parquet(self.events)

        return (
            current_row_changes(archive_stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.base}/_checkpoint_changes")
            .foreachBatch(write)
        )

    def groups_writer(self):
        events = self.spark.readStream.schema(EVENTS).parquet(self.events)

        def write(batch: DataFrame, batch_id: int) -> None:
            self.table.upsert(batch.withColumn("version", F.lit(batch_id).cast("long")))

        return (
            group_values(events, self.buckets)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.base}/_checkpoint_groups")
            .foreachBatch(write)
        )

    def run_available(self, archive_stream: DataFrame) -> None:
        run_available(self.changes_writer(archive_stream))
        if path_exists(self.spark, self.events):
            run_available(self.groups_writer())

    def read(self) -> DataFrame:
        """The view: one row per (sensor, minute) that has a visible reading."""
        if not path_exists(self.spark, self.table.path):
            return self.spark.createDataFrame(
                [], "sensor_id bigint, minute timestamp, temperature double, humidity double"
            )
        slices = self.table.read().where(F.col("present"))
        minutes = slices.groupBy("sensor_id", "minute_us").agg(
            F.max("temperature").alias("temperature"), F.max("humidity").alias("humidity")
        )
        return minutes.select(
            "sensor_id",
            F.timestamp_micros("minute_us").alias("minute"),
            F.col("temperature.v").alias("temperature"),
            F.col("humidity.v").alias("humidity"),
        )
