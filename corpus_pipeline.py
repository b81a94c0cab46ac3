"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again:

1. `toxicity` drops documents predicted to be toxic.
2. `quality` drops documents predicted to be bad text.
3. `near_duplicates` keeps the first document of each near-duplicate group.
4. `decontamination` drops documents that hold a benchmark item.
5. `packing` returns the remaining documents as packed token sequences.

Decisions apply to doc_ids: repeated rows of one document stay or go together, and a
row without a doc_id always stays.  Empty texts link with nothing and hold no
benchmark item.  An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.decontamination import benchmark_leaks
from sensorium.llm.jaccard_join import near_duplicates
from sensorium.llm.packing import packed
from sensorium.llm.quality import quality
from sensorium.llm.tables import staged
from sensorium.llm.toxicity import toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `rejected`; rows without one stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, toxicity(docs, labels).where("predicted = 1"))


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, quality(docs, labels).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_bad_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
