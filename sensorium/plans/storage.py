"""Table layouts on plain Parquet: versioned snapshots and keyed change logs.

* A **versioned table** writes each full rewrite into a new version folder.  Spark's
  file committer publishes `_SUCCESS` only after every file of the job is in place,
  and readers take the newest version that has it, so they see the old or the new
  table, never a mix.
* A **keyed table** is an append-only change log.  Reading resolves it to the row
  with the greatest arrival order per key, so re-writing the same rows, in any
  batches and any order of batches, leaves the same state.

Work folders live under the session's checkpoint folder (`spark.checkpoint.dir`),
which a cluster sets to shared storage.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Largest row count that a size-checked join side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session without one gets a fresh local folder if it runs on this machine alone;
    on a cluster, executors could not share it, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="sensorium-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and saved in the checkpoint folder, with its lineage cut.

    Used for small intermediate tables that several branches of a plan read, so
    the data behind them is scanned once and a lost executor does not force
    recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job `name`, under the checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/sensorium/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


OWNER_MARK = "_stream_owner"


def claim_for_stream(spark: SparkSession, path: str) -> None:
    """Mark the table folder at `path` as written by a stream; readers don't see the mark."""
    fs, mark = _fs(spark, f"{path}/{OWNER_MARK}")
    if not fs.exists(mark):
        fs.create(mark, True).close()


def owned_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream writes the folder, by its mark or by the log of Spark's own file sink."""
    return any(path_exists(spark, f"{path}/{name}") for name in (OWNER_MARK, "_spark_metadata"))


@contextmanager
def timestamp_micros(spark: SparkSession):
    """Write Parquet timestamps as TIMESTAMP_MICROS (with min/max statistics) instead of INT96.

    Row-group statistics on the time column let time filters skip data.
    """
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def date_layout(df: DataFrame, key=("seq",), date_col: str = "event_date", sort_col: str = "timestamp",
                files_per_date: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Cluster rows for a write partitioned by `date_col`, optionally dropping copies on the way.

    Rows go to tasks by (date, a hash of `key` modulo `files_per_date`), so a busy
    day is written by several tasks and each task writes few files; the hash is
    deterministic, so a retried task writes the same rows.  With `drop_copies`,
    rows equal in `key` (which must then be identical) are kept once; that
    de-duplication reuses the same shuffle.  Rows are sorted by `sort_col` inside
    each file, which keeps row-group time ranges narrow.  `files_per_date`
    defaults to the session's shuffle partition count, so even a date that holds
    a large share of all rows is spread over every task; adaptive execution then
    merges small partitions.
    """
    key = list(key)
    if files_per_date is None:
        setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        files_per_date = int(setting) if str(setting).isdigit() else 200
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(files_per_date))
    out = df.withColumn("_bucket", bucket).repartition(F.col(date_col), F.col("_bucket"))
    if drop_copies:
        out = out.dropDuplicates([date_col, "_bucket", *key])
    return out.drop("_bucket").sortWithinPartitions(date_col, sort_col)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether `df` has at most `max_rows` rows; reads at most `max_rows + 1` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`broadcast(df)` if it has at most `max_rows` rows, else `df` for a shuffle join.

    The check reads at most `max_rows + 1` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class VersionedTable:
    """A Parquet table whose every write is a complete new version, published atomically."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = (), number: int | None = None) -> str:
        """Publish `df` as the version `number`, by default the time in milliseconds; the greatest one is current."""
        number = int(time.time() * 1000) if number is None else number
        version = f"v{number:015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.base}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with timestamp_micros(self.spark):
            writer.parquet(path)
        return path

    def versions(self) -> Iterator[tuple[int, str]]:
        """Number and path of each committed version, newest first."""
        for name in sorted(child_names(self.spark, self.base), reverse=True):
            if name.startswith("v") and path_exists(self.spark, f"{self.base}/{name}/_SUCCESS"):
                yield int(name[1:16]), f"{self.base}/{name}"

    def current_version(self) -> str | None:
        return next((path for _, path in self.versions()), None)

    def read(self) -> DataFrame:
        path = self.current_version()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.base}")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)


class KeyedTable:
    """Upsert table: an append-only Parquet change log resolved to the newest row per key.

    `order` names the arrival-order column (any orderable type, e.g. a long or a
    struct); the row with the greatest order wins, whatever its other values.
    Rows with equal key and order must be identical, so replays are harmless.
    """

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...], order: str,
                 schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = tuple(key)
        self.order = order
        self.schema = schema

    def upsert(self, rows: DataFrame) -> None:
        with timestamp_micros(rows.sparkSession):
            rows.write.mode("append").parquet(self.path)

    def log(self) -> DataFrame:
        if self.schema is not None and not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)

    def read(self) -> DataFrame:
        return newest_per_key(self.log(), self.key, self.order)


def newest_per_key(df: DataFrame, key, order: str) -> DataFrame:
    """One row per `key`: the row with the greatest `order`, all columns kept.

    Planned as a hash-partitioned aggregate of `max(struct(order, ...))` with a
    map-side partial phase, so repeated keys are combined before the shuffle.
    """
    key = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in key and c != order]
    best = df.groupBy(*key).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_newest"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"_newest.{c}").alias(c) for c in [order, *rest]]).select(
        *df.columns
    )
