"""The dashboard's live views, stated over tables so that any instant can be replayed.

* **live snapshot** at `as_of`: per metric, the newest (timestamp, id) current row
  with a value in (start of as_of's UTC minute, as_of]; defaults 20 / 80 otherwise.
  A reading on second :00 therefore never shows, and values reset every minute.
* **snapshot series**: the live snapshot at every epoch-aligned tick of a period.
* **hold last**: sample and hold; at each tick the newest row at or before it.
* **trailing history**: the 14-point line chart, the last 14 snapshot values.

Tick grids come from `spark.range` over the period, so their size is set by the
parameters, not by the data.  Every reading is assigned to the first tick at or
after it and reduced per tick with a map-side partial `max`; running maxima over
ticks are split into buckets so no window holds the whole period in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import time as tm
from sensorium.operators.readings import latest_metric_values, newest_struct
from sensorium.plans.storage import checkpointed


MINUTE = 60 * tm.MICROS_PER_SECOND


def ts_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def tick_grid(spark: SparkSession, start, end, every: int = 10) -> DataFrame:
    """Instants from `start` to `end`, both included, that are whole multiples of `every` seconds."""
    step = every * tm.MICROS_PER_SECOND
    first = -(-tm.micros_of(start) // step)
    last = tm.micros_of(end) // step
    return spark.range(first, last + 1).select(F.timestamp_seconds(F.col("id") * every).alias("tick"))


def first_tick(start, every: int) -> int:
    step = every * tm.MICROS_PER_SECOND
    return -(-tm.micros_of(start) // step) * step


def _metric_structs(prefix: str = "_") -> list[Column]:
    return [
        F.max(
            F.when(F.col(m).isNotNull(), newest_struct(F.col("timestamp"), F.col("id"), F.col(m).alias("v")))
        ).alias(f"{prefix}{m}")
        for m in schemas.METRICS
    ]


def _with_defaults(df: DataFrame, cols=schemas.METRICS) -> DataFrame:
    return df.withColumns({m: F.coalesce(F.col(m), F.lit(schemas.METRIC_DEFAULTS[m])) for m in cols})


def live_snapshot(current_window: DataFrame, as_of, by=()) -> DataFrame:
    """The live values at `as_of` from current rows (one per id) around it.

    `current_window` must already be resolved to current rows; only rows in
    (minute start, as_of] are used.  One row (per `by` group) with the defaults
    filled in.
    """
    t = tm.micros_of(as_of)
    minute_start = t - t % MINUTE
    ts = F.col("timestamp")
    rows = current_window.where((ts > ts_literal(minute_start)) & (ts <= ts_literal(t)))
    values = latest_metric_values(rows, by)
    if by:
        return _with_defaults(values)
    # A global aggregate always yields one row; fill it for an empty input too.
    return _with_defaults(values).select(ts_literal(t).alias("as_of"), *schemas.METRICS)


def _assign_ticks(rows: DataFrame, every: int, first: int, reset_each_minute: bool) -> DataFrame:
    tick = tm.ceil_to("timestamp", every)
    tick = F.greatest(tick, ts_literal(first))
    out = rows.withColumn("tick", tick)
    if reset_each_minute:
        same_minute = tm.utc_minute("tick") == tm.utc_minute("timestamp")
        not_on_minute = tm.utc_minute("timestamp") != F.col("timestamp")
        out = out.where(same_minute & not_on_minute)
    return out


def _running_max_by_bucket(grid: DataFrame, keys: list[str], value_cols: list[str], bucket_seconds: int) -> DataFrame:
    """Running `max` of `value_cols` over `tick`, per `keys`, split into time buckets.

    Inside a bucket a window does the running max; a second, small window carries
    the maxima of earlier buckets forward.
    """
    b = grid.withColumn("_bucket", tm.floor_to("tick", bucket_seconds))
    inner = Window.partitionBy(*keys, "_bucket").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumns({c: F.max(c).over(inner) for c in value_cols})
    totals = b.groupBy(*keys, "_bucket").agg(*[F.max(c).alias(f"_prev{c}") for c in value_cols])
    outer = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", *[F.max(f"_prev{c}").over(outer).alias(f"_prev{c}") for c in value_cols])
    joined = b.join(totals, [*keys, "_bucket"], "left")
    return joined.select(
        *keys, "tick", *[F.greatest(F.col(c), F.col(f"_prev{c}")).alias(c) for c in value_cols]
    )


def snapshot_series(spark: SparkSession, current_window: DataFrame, start, end, every: int = 10) -> DataFrame:
    """The live snapshot at every tick from `start` to `end`.

    `current_window` holds current rows (one per id) covering (minute of start, end].
    A reading shows from the first tick at or after it until its minute ends, so
    each reading is assigned to that tick and dropped if the tick is in the next
    minute; a running max over each minute's ticks gives the newest reading.
    """
    lo, hi = tm.micros_of(start), tm.micros_of(end)
    first = first_tick(start, every)
    ts = F.col("timestamp")
    rows = current_window.where((ts > ts_literal(lo - lo % MINUTE)) & (ts <= ts_literal(hi)))
    per_tick = _assign_ticks(rows, every, first, reset_each_minute=True).groupBy("tick").agg(*_metric_structs())
    grid = tick_grid(spark, start, end, every).withColumn("_minute", tm.utc_minute("tick"))
    joined = grid.join(per_tick, "tick", "left")
    w = Window.partitionBy("_minute").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    shown = joined.select("tick", *[F.max(f"_{m}").over(w).v.alias(m) for m in schemas.METRICS])
    return _with_defaults(shown)


def hold_last(spark: SparkSession, current: DataFrame, start, end, every: int = 10,
              bucket_seconds: int = 3600, by=()) -> DataFrame:
    """Sample and hold: at each tick, per metric, the newest current row at or before it.

    Rows before `start` are folded into the first tick, so the held value entering
    the period is part of the same running max.  With `by`, there is one row per
    tick for every non-null key of `current`, also for keys whose rows all lack a
    time (they hold the defaults).  The per-tick maxima are the only thing the
    rest of the plan reads, so they are checkpointed once (a table of at most
    keys x ticks rows) instead of re-reading the readings in every branch.
    """
    by = list(by)
    first = first_tick(start, every)
    step = every * tm.MICROS_PER_SECOND
    last = tm.micros_of(end) // step * step
    rows = current
    for k in by:
        rows = rows.where(F.col(k).isNotNull())
    ts = F.col("timestamp")
    in_range = ts.isNotNull() & (ts <= ts_literal(tm.micros_of(end)))
    tick = F.when(in_range, F.greatest(tm.ceil_to(ts, every), ts_literal(first)))
    per_tick = (
        rows.withColumn("tick", tick)
        .where(F.col("tick").isNotNull() | F.lit(bool(by)))
        .groupBy(*by, "tick")
        .agg(*_metric_structs())
    )
    per_tick = checkpointed(per_tick)
    if by:
        keys = per_tick.select(*by).distinct()
        grid = keys.select(
            *by,
            F.explode(F.sequence(ts_literal(first), ts_literal(last), F.expr(f"INTERVAL {every} SECONDS"))).alias("tick"),
        )
    else:
        grid = tick_grid(spark, start, end, every)
    joined = grid.join(per_tick.where(F.col("tick").isNotNull()), [*by, "tick"], "left")
    held = _running_max_by_bucket(joined, by, [f"_{m}" for m in schemas.METRICS], bucket_seconds)
    out = held.select(*by, "tick", *[F.col(f"_{m}.v").alias(m) for m in schemas.METRICS])
    return _with_defaults(out)


def trailing_history(series: DataFrame, start, n: int = 14, every: int = 10, bucket_seconds: int = 3600) -> DataFrame:
    """At each tick, the last `n` values of `series` (oldest first), padded with the defaults.

    Element k is the value at tick - (n - k) * every, or the default before `start`.
    Ticks are split into buckets; the last n - 1 ticks of each bucket are copied
    into the next one so that a bucketed window sees the whole trailing frame.
    """
    span = (n - 1) * every
    # A bucket must be at least as long as the frame, so one carried copy suffices.
    bucket_seconds = max(bucket_seconds, span)
    # The series (one row per tick) feeds two branches; checkpoint it once.
    series = checkpointed(series)
    b = series.withColumn("_bucket", tm.floor_to("tick", bucket_seconds))
    carried = b.where(
        F.unix_micros(F.col("tick")) >= F.unix_micros(F.col("_bucket")) + F.lit((bucket_seconds - span) * 1_000_000)
    ).withColumns(
        {"_bucket": F.timestamp_micros(F.unix_micros(F.col("_bucket")) + F.lit(bucket_seconds * 1_000_000)), "_own": F.lit(False)}
    )
    both = b.withColumn("_own", F.lit(True)).unionByName(carried)
    w = Window.partitionBy("_bucket").orderBy("tick").rowsBetween(-(n - 1), 0)
    framed = both.select(
        "tick", "_own", *[F.collect_list(m).over(w).alias(m) for m in schemas.METRICS]
    ).where(F.col("_own"))

    def pad(m: str) -> Column:
        fill = F.lit(schemas.METRIC_DEFAULTS[m])
        return F.concat(F.array_repeat(fill, F.lit(n) - F.size(F.col(m))), F.col(m)).alias(m)

    return framed.select("tick", *[pad(m) for m in schemas.METRICS])


def sensor_snapshot(all_readings: DataFrame, current_window: DataFrame, as_of) -> DataFrame:
    """The live snapshot of every sensor at `as_of`, with the count of its rows in the minute."""
    t = tm.micros_of(as_of)
    minute_start = t - t % MINUTE
    ts = F.col("timestamp")
    rows = current_window.where(
        (ts > ts_literal(minute_start)) & (ts <= ts_literal(t)) & F.col("sensor_id").isNotNull()
    )
    per_sensor = rows.groupBy("sensor_id").agg(*_metric_structs(), F.count(F.lit(1)).alias("readings"))
    sensors = all_readings.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    joined = sensors.join(per_sensor, "sensor_id", "left")
    out = joined.select(
        "sensor_id",
        *[F.col(f"_{m}.v").alias(m) for m in schemas.METRICS],
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
    )
    return _with_defaults(out)
