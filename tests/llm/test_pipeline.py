"""The corpus pipeline from raw documents to packed sequences."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_works_on_what_the_one_before_kept(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert 0.5 * left < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == left


def test_copies_and_leaks_go_and_rows_without_an_id_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    clean = docs.where("length(text) > 500").orderBy("doc_id").limit(5)
    added = clean.withColumn("doc_id", F.col("doc_id") + 1_000_000).unionByName(
        clean.limit(1).withColumn("doc_id", F.lit(2_000_000).cast("long")).withColumn("text", F.lit(item))).unionByName(
        clean.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(None).cast("string")))
    given = clean.unionByName(added).select(docs.columns)
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {row.doc_id for row in df.select("doc_id").collect()}
    once = ids(stages["near_duplicates"](spark, given, sf001))
    assert None in once and 2_000_000 in once and not any(1_000_000 <= (i or 0) < 2_000_000 for i in once)
    assert ids(given) - ids(stages["decontamination"](spark, given, sf001)) >= {2_000_000}


def test_no_documents_pass_through_every_stage(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
