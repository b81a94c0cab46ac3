"""Results of whole operators: optimal weights, written shards, token counts, repeated rows and empty tables.

All texts here are made up for the tests.
"""

import os

import numpy as np
from pyspark.sql import functions as F

from sensorium.llm import decontamination, hamming_search, hilbert_shards, quality, token_counts
from tests.llm.test_operators import docs_of, prose


def test_dual_coordinate_descent_reaches_the_optimum():
    rng = np.random.default_rng(2)
    ratios = rng.normal(size=12)
    rows = [np.sort(rng.choice(12, rng.integers(1, 6), replace=False)) for _ in range(40)]
    signs, costs = rng.choice([-1.0, 1.0], 40), rng.uniform(0.2, 2.0, 40)
    points = np.zeros((40, 12))
    for point, row in zip(points, rows):
        point[row] = ratios[row] / np.linalg.norm(ratios[row])
    loss = lambda w: 0.5 * w @ w + np.sum(costs * np.maximum(0, 1 - signs * (points @ w)))
    found = quality.dual_coordinate_descent(rows, signs, ratios, costs, epochs=3000)
    # The loss is convex: no better point nearby means none at all.
    best = min(loss(found + rng.normal(size=12) * scale) for scale in (1e-4, 1e-3, 1e-2, 0.1, 1) for _ in range(3000))
    assert loss(found) <= best + 1e-6 < loss(np.zeros(12))


def test_written_shards_hold_each_row_once_and_few_sources(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 40), "en", f"src{i % 8}", "x") for i in range(400)],
                                 "doc_id long, text string, lang string, source string, curve string")
    hilbert_shards.write_shards(docs, str(tmp_path / "shards"), shards=16)
    rows = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(repr, rows.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))
    sizes = [r["count"] for r in rows.groupBy("shard").count().collect()]
    assert sizes == [25] * 16
    # A reader of one source skips most shards.
    spread = rows.groupBy("source").agg(F.countDistinct("shard").alias("n")).agg(F.avg("n")).first()[0]
    assert spread <= 6


def test_token_counts_of_whole_texts(spark):
    import sentencepiece

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", "  ", "<s> </s> <unk>", "é\u0301 日本", prose(1, 9000), "x" * 70_000]
    for r in token_counts.token_counts(docs_of(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        tokens = len(model.encode(text))
        assert tuple(r) == (r.doc_id, len(text.encode()), tokens, tokens > 4096)


def test_repeated_rows_take_no_neighbour_away(spark):
    codes = spark.createDataFrame([(i, bytearray([i, 0])) for i in range(12)], "id long, code binary")
    rows = lambda df: sorted(map(tuple, df.collect()))
    once = rows(hamming_search.nearest_codes(codes, codes, k=3))
    assert rows(hamming_search.nearest_codes(codes.union(codes).union(codes), codes.union(codes), k=3)) == once and len(once) == 36


def test_leaks_in_repeated_and_in_no_documents(spark):
    item = prose(9, 40)
    docs = docs_of(spark, [f"{prose(1, 100)} {item}", prose(2, 100)])
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs.union(docs), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)] * 2
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).isEmpty()
