"""The message log as a Kafka topic.

These need the Spark Kafka connector on the classpath.  Offline, the same
envelope is read from Parquet files (see `sources.tables`), and every operator
downstream of the log works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium import schemas


def kafka_source(spark: SparkSession, servers: str, topic: str = schemas.TOPIC,
                 starting: str = "earliest", **options) -> DataFrame:
    """Subscribe to one topic as a stream of envelope rows (key, value, topic, partition, offset, ...)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name) for f in schemas.ENVELOPE.fields])


def write_messages(messages: DataFrame, fmt: str = "kafka", checkpoint: str | None = None, **options):
    """Publish rows with `key` and `value`, and their own `topic` and `headers` if they have them.

    A stream needs `checkpoint` and returns its writer, to be started.  Other formats than
    Kafka keep the same rows, which serves for tests and for logs kept as files.
    """
    if fmt == "kafka":
        messages = messages.select(*[c for c in ("key", "value", "topic", "headers") if c in messages.columns])
    if messages.isStreaming:
        return messages.writeStream.format(fmt).options(**options).option("checkpointLocation", checkpoint)
    return messages.write.format(fmt).options(**options).save()


def kafka_sink(messages: DataFrame, servers: str, topic: str | None = schemas.TOPIC, acks: str = "1", checkpoint: str | None = None):
    """Publish messages to Kafka; with `topic=None`, each to the topic that its row names."""
    options = {"kafka.bootstrap.servers": servers, "kafka.acks": acks} | ({"topic": topic} if topic else {})
    return write_messages(messages, checkpoint=checkpoint, **options)
