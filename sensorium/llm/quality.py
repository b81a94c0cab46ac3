"""Text quality by a support vector machine on n-gram indicators scaled by naive Bayes ratios.

A text is the set of its byte n-grams, hashed to a fixed number of features, and of
the word pairs, triples and so on in which one word repeats.  Each feature is scaled by its log-count ratio between good and bad training texts, and a
linear hinge-loss model is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.labelled import training_texts
from sensorium.llm.text import fold, text_batches, texts_of, word_hashes

FOLDS, HELD_FOLD = 3, 1
FEATURE_BITS = 18
GRAM_BYTES = (2, 3, 4)
# Features 0, 1, 2 ... also tell that a word occurs once, twice, three times ... in a row.
REPEATS = 8
SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 12


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # one per feature, with the naive Bayes ratio already in it
    ratios: np.ndarray
    slope: float
    intercept: float


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted numbers of the features it has."""
    words, bounds = word_hashes(texts)
    for text, start, stop in zip(pc.fill_null(texts, "").cast(pa.binary()), bounds[:-1], bounds[1:]):
        raw = np.frombuffer(text.as_buffer(), np.uint8).astype(np.uint32)
        found = np.zeros(1 << FEATURE_BITS, bool)
        for size in GRAM_BYTES:
            code = np.full(max(0, len(raw) - size + 1), size, np.uint32)
            for k in range(size):
                code = code * np.uint32(0x01000193) ^ raw[k : k + len(code)]
            found[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)] = True
        changes = np.flatnonzero(words[start : stop - 1] != words[start + 1 : stop]) if stop - start > 1 else np.zeros(0, int)
        longest = int(np.diff(np.concatenate(([-1], changes, [stop - start - 1]))).max())
        found[: min(longest, REPEATS)] = True
        yield np.flatnonzero(found).astype(np.int32)


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, costs: np.ndarray,
                            epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the hinge-loss model of unit-length rows; `costs` bound each row's dual variable."""
    weights, alphas = np.zeros(len(ratios)), np.zeros(len(rows))
    lengths = [max(1e-9, float(np.linalg.norm(ratios[row]))) for row in rows]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            if len(rows[i]):
                scaled = ratios[rows[i]] / lengths[i]
                gradient = signs[i] * float(weights[rows[i]] @ scaled) - 1
                new = min(max(alphas[i] - gradient, 0.0), costs[i])
                if new != alphas[i]:
                    weights[rows[i]] += (new - alphas[i]) * signs[i] * scaled
                    alphas[i] = new
    return weights


def _margin(row: np.ndarray, weights: np.ndarray, ratios: np.ndarray) -> float:
    own = ratios[row]
    return float(weights[row] @ own) / max(1e-9, float(np.linalg.norm(own)))


def fit_quality(sample: DataFrame) -> QualityModel:
    """The model of `sample(label, text)`, label 1 for good texts.

    One part in five only calibrates the probabilities.  Without texts of both
    classes, every text gets the share of the class that there is.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in features(batch.column(1))], pa.binary())],
                                  ["label", "features"])

    found = sample.mapInArrow(read, "label int, features binary").toArrow()
    # The rows stay views of the one table that arrived.
    rows = [np.frombuffer(x.as_buffer(), np.int32) for x in found["features"]]
    signs = np.where(found["label"].to_numpy() > 0, 1.0, -1.0)
    zero = np.zeros(1 << FEATURE_BITS)
    if len(set(signs.tolist())) < 2:
        return QualityModel(zero, zero, 0.0, 5.0 if not len(signs) or signs[0] > 0 else -5.0)
    apart = np.random.default_rng(1).random(len(rows)) < 0.2 if len(rows) >= 50 else np.zeros(len(rows), bool)
    if len(set(signs[~apart].tolist())) < 2:
        apart[:] = False
    learn = np.flatnonzero(~apart)
    shares = []
    for sign in (1, -1):
        times = np.full(len(zero), SMOOTHING)
        for i in learn:
            if signs[i] == sign:
                times[rows[i]] += 1
        shares.append(times / times.sum())
    ratios = np.log(shares[0] / shares[1])
    weights = dual_coordinate_descent([rows[i] for i in learn], signs[learn], ratios, np.full(len(learn), PENALTY))
    test = np.flatnonzero(apart) if len(set(signs[apart].tolist())) == 2 else learn
    margins = np.array([_margin(rows[i], weights, ratios) for i in test])
    return QualityModel(weights, ratios, *_calibrated(margins, signs[test] > 0))


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from margins to probabilities (Platt scaling)."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design, curve = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(hessian, design.T @ (target - p)), -5, 5)
    return float(curve[0]), float(curve[1])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id, score` per row of `docs(doc_id, text)`; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_batches(batches):
            margins = np.array([_margin(row, model.weights, model.ratios) for row in features(batch.column(1))])
            scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.intercept, -30, 30)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts_of(docs, "doc_id").mapInArrow(score, "doc_id long, score double")


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of `docs`, learned from `labels(doc_id, quality)` outside the held-out fold.

    Returns `doc_id, held_out, score, predicted`; 1 is good.
    """
    model = fit_quality(training_texts(docs, labels, "quality", fold(F.col("doc_id"), FOLDS) != HELD_FOLD))
    return quality_scores(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_job(spark, data_dir: str) -> DataFrame:
    """Quality scores of the `documents` table."""
    return quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
