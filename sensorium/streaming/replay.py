"""Second judgement of rejected records, after senders have gained new fields.

Everything a replay decides is published as one new version of one small table, which
readers of the archive, the keyed tables and the rejects all apply.  So a recovered
record leaves the rejects in the moment it appears in the archive and the keyed tables,
and there it stands by its original arrival: a newer reading of the same id stays.

The table grows with the rejected records of the reason that replays look for, not with
the log.  Replays of one deployment run one after the other; the stream may go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import wire
from sensorium.functions.time import utc_day
from sensorium.operators.messages import RECORD_KEY
from sensorium.plans.storage import VersionedTable
from sensorium.streaming import ingest


def replay_rejects(spark: SparkSession, paths: ingest.IngestPaths, missing: float | None = 0.0) -> DataFrame:
    """Decode the records rejected for an unknown field again, passing over such fields.

    Returns the records recovered by this run.  The others stay rejected under the
    reason that is left, so a second run finds nothing to do.
    """
    waiting = ingest.rejected_rows(spark, paths).where("reason = 'unknown_field'").select(
        F.col("payload").alias("value"), *RECORD_KEY, "sensor_id", "broker_time")
    earlier = ingest.replayed_records(spark, paths)
    if waiting.isEmpty():
        return earlier.limit(0)
    run = (earlier.agg(F.max("run")).first()[0] or 0) + 1
    judged = wire.decode_columns(waiting, key=None, missing=missing, other_fields=True).select(
        "reading.id", "sensor_id", "reading.temperature", "reading.humidity", "reading.timestamp",
        utc_day("reading.timestamp").alias("event_date"), *RECORD_KEY, "broker_time", "reason", F.lit(run).cast("long").alias("run"))
    table = VersionedTable(spark, paths.replayed, ingest.REPLAYED)
    table.write(earlier.unionByName(judged))
    return table.read().where((F.col("run") == run) & F.col("reason").isNull())
