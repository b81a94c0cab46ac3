"""Operators over message-log records: replay removal, payload decoding and rejects.

A log record is identified by (topic, partition, offset).  Consumer restarts can
deliver a block of records twice (identical rows); a sender's resend is a new
record under a new offset and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions import time as tm
from sensorium.functions import wire

RECORD_KEY = ["topic", "partition", "offset"]


def replay_dedup(messages: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset), all seven envelope columns."""
    return messages.dropDuplicates(RECORD_KEY)


def unwrap_value(messages: DataFrame) -> DataFrame:
    """The payload text of each record with its log position."""
    return messages.select(wire.payload_text("value").alias("payload"), "partition", "offset", "timestamp")


def decode_all(messages: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Every record with its decoded reading and rejection reason (null when accepted)."""
    return wire.decode_columns(messages, "value", "key", missing)


def decode_readings(messages: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Accepted payloads as typed readings, with the sender's sensor id and the log position."""
    return (
        decode_all(messages, missing)
        .where(F.col("reason").isNull())
        .select("reading.*", "partition", "offset")
    )


def accepted_records(messages: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Accepted records as archive rows: the reading plus the record's (topic, partition, offset)."""
    return (
        decode_all(messages, missing)
        .where(F.col("reason").isNull())
        .select("reading.*", "topic", "partition", "offset")
    )


def reject_malformed(messages: DataFrame) -> DataFrame:
    """Payloads that decoding does not accept, with the first reason that applies."""
    return (
        decode_all(messages)
        .where(F.col("reason").isNotNull())
        .select("payload", "reason", "partition", "offset")
    )


def reject_summary(messages: DataFrame) -> DataFrame:
    """Per UTC day of the broker time and reason: rejected records and all records that day.

    Copies of a record are identical, so payloads are decoded where they are read
    and only (record, day, reason) crosses the shuffle that drops the copies.
    """
    records = (
        decode_all(messages)
        .select(*RECORD_KEY, tm.utc_day("timestamp").alias("day"), "reason")
        .dropDuplicates(RECORD_KEY)
    )
    per_day = records.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = F.sum("n").over(Window.partitionBy("day"))
    return (
        per_day.withColumn("records", totals)
        .where(F.col("reason").isNotNull())
        .select("day", "reason", F.col("n").alias("rejected"), "records")
    )


def parse_wire_timestamps(messages: DataFrame) -> DataFrame:
    """Payloads with a non-null timestamp member: its text and the instant it names (or null)."""
    rows = wire.wire_time_member(messages, "value").where(F.col("wire").isNotNull())
    return rows.select(
        "partition", "offset", "wire", wire.parse_wire_member(F.col("wire"), F.col("_ts_type")).alias("parsed")
    )
