"""What the stateful streams share: a state store with timers and maps, and a log of changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.plans.storage import KeyedTable
from sensorium.streaming.ingest import BATCH_ID, write_batch
from sensorium.streaming.runner import run_available

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_changes(spark: SparkSession, changes: DataFrame, base: str, key: tuple[str, ...]) -> DataFrame:
    """Run a stream of changed rows over the input available now, and return the rows that stand.

    Each change replaces the row with its `key`, or withdraws it if it is `withdrawn`.
    Changes and checkpoint lie under `base`, where a later run goes on.
    """
    # With its schema declared, the log can be read before any change is written.
    table = KeyedTable(spark, f"{base}/changes", key, "batch_id", T.StructType([*changes.schema.fields, BATCH_ID]))

    def save(rows: DataFrame, batch_id: int) -> None:
        write_batch(spark, rows.withColumn("batch_id", F.lit(batch_id).cast("long")), table.path, ("batch_id",))

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(changes.writeStream.outputMode("update").option("checkpointLocation", f"{base}/_checkpoint").foreachBatch(save))
    finally:
        spark.conf.set(STATE_STORE, before)
    return table.read().where("not withdrawn").drop("withdrawn", "batch_id")
