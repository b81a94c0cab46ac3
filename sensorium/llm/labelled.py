"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.text import texts_of

SAMPLE_ROWS = 12_000


def training_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int = SAMPLE_ROWS) -> DataFrame:
    """`(label, text)` of at most `limit` labelled documents for which `usable` holds.

    `usable` is a condition on `doc_id`.  Copies of a text count once, or their
    words would pass for evidence.  The choice depends on nothing but the
    doc_ids' hashes, so it is the same in every run, and its small table of ids is
    sent to the tasks that read the texts.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    found = texts_of(docs, "doc_id").join(F.broadcast(chosen), "doc_id")
    return found.select("label", F.coalesce("text", F.lit("")).alias("text")).distinct()
