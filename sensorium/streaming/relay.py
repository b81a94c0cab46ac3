"""The message log cleaned for other consumers: valid readings to one topic, rejected messages to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions import wire
from sensorium.operators.messages import decode_all

CLEAN, REJECTS = "sensor-readings", "sensor-rejects"
SOURCE = ["source_topic", "source_partition", "source_offset"]


def relayed(messages: DataFrame, clean: str = CLEAN, rejects: str = REJECTS) -> DataFrame:
    """One message for each log row, with its position there as columns and as headers.

    A valid reading is written anew in the strict wire format; a rejected message keeps
    its bytes.  Nothing is held back or remembered, so it works on a stream as on a table.
    """
    valid = F.col("reason").isNull()
    again = wire.encode_payload("reading.id", "reading.temperature", "reading.humidity", "reading.timestamp").cast("binary")
    position = [F.col(name.removeprefix("source_")).alias(name) for name in SOURCE]
    rows = decode_all(messages).select(
        *position, F.when(valid, clean).otherwise(rejects).alias("topic"), "key", F.when(valid, again).otherwise(F.col("value")).alias("value"))
    headers = F.array(*[F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value")) for name in SOURCE])
    return rows.withColumn("headers", headers)


def published(messages: DataFrame) -> DataFrame:
    """Relayed messages, each log record once: copies in the log and repeated publications are equal."""
    return messages.dropDuplicates(SOURCE)
