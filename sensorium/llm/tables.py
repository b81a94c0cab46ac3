"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorium.plans.storage import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` computed once and written as Parquet in the shared folder, then read from there.

    Several later steps can read it, with only the columns they need, and the
    loss of an executor does not bring back the work before it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
