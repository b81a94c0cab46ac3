"""The message log read as a stream with the declared envelope schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium import schemas
from sensorium.sources.tables import stream_table
from sensorium.streaming.runner import run_available, write_files


def message_scan(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Stream the log into a Parquet folder (exactly once) and return what the stream delivered."""
    stream = stream_table(spark, data_dir, "sensor_messages")
    run_available(write_files(stream, out, checkpoint))
    return spark.read.schema(schemas.ENVELOPE).parquet(out)


def console_preview(stream: DataFrame, n: int = 10, checkpoint: str | None = None):
    """Print the first `n` rows of each micro-batch, as the stream job's console preview does."""
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer
