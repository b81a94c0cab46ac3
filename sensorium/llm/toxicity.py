"""Toxic passages by maximum-scoring segments of token log-odds.

1. Tokens are words and word stems, so that inflected forms count together.  They get
   log-odds between toxic and other training texts, with a Dirichlet prior in
   proportion to their overall frequency, less a margin for chance, so only
   well-attested tokens score above zero.  Every other token costs a little.
2. One linear scan per text finds all maximal scoring segments: runs of tokens whose
   total cannot be raised by making them longer or shorter.
3. In text of the other class, the best segment's score follows an extreme-value
   distribution whose rate solves `sum(p * exp(rate * score)) = 1`.  It turns a
   segment's score into a surprise in nats, allowing for the length of the text.  The
   surprises of all significant segments add up, and a logistic curve fitted on the
   training texts maps the total to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.labelled import training_texts
from sensorium.llm.text import LETTER_BYTES, fold, mixed, text_batches, texts_of, word_hashes

FOLDS, HELD_FOLD = 5, 0
PRIOR_TOKENS = 1000.0
# Standard deviations taken off a token's log-odds.
CAUTION = 1.5
TOKEN_COST = 0.05
LEAST_SCORE = 1.0
# Bytes of a word that make a token of their own; 0 stands for the whole word.
STEMS = (0, 5, 7)
# Segments count as significant if a text of their length is unlikely to have one as good by chance.
SIGNIFICANT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    tokens: np.ndarray  # sorted hashes of the tokens that score above zero
    scores: np.ndarray
    rate: float
    log_scale: float
    slope: float
    intercept: float

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.intercept, -30, 30)))


def maximal_segments(positions: np.ndarray, scores: np.ndarray, cost: float = TOKEN_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first token, last token, score), in one pass.

    `positions` are the tokens with a positive score; all others cost `cost` each.
    Each segment keeps the running total before and after it.  A new segment joins
    earlier ones back to the nearest that began from a lower total, if it ends higher.
    """
    found: list[tuple[int, int, float, float]] = []
    total, after = 0.0, 0
    for at, score in zip(positions.tolist(), scores.tolist()):
        low = total - cost * (at - after)
        total, after = low + score, at + 1
        first, left = at, low
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, left, total))
    return [(first, last, right - left) for first, last, left, right in found]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of token hashes for each kind of stem, and where each text's words begin and end."""
    rows = []
    for kind, stem in enumerate(STEMS):
        hashes, bounds = word_hashes(texts, LETTER_BYTES, stem or None)
        rows.append(mixed(hashes + np.uint64(kind)))
    return np.stack(rows), bounds


def _lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that tell of toxic texts, sorted, with their scores.

    A text counts a token once, because repeats within a text are not independent.
    The sample bounds how many tokens there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words, bounds = _tokens(batch.column(1))
            once = [np.unique(words[:, start:stop]) for start, stop in zip(bounds[:-1], bounds[1:])]
            toxic = np.repeat(batch.column(0).to_numpy() > 0, [len(x) for x in once])
            values, back = np.unique(np.concatenate(once), return_inverse=True)
            yield pa.record_batch(
                [pa.array(values.view(np.int64)), pa.array(np.bincount(back, toxic, len(values)).astype(np.int64)),
                 pa.array(np.bincount(back, ~toxic, len(values)).astype(np.int64))], ["token", "toxic", "other"])

    counts = sample.mapInArrow(count, "token long, toxic long, other long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    n_toxic, n_other = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("other")).first())
    everything = max(1, n_toxic + n_other)
    prior = 0.5 + PRIOR_TOKENS * (F.col("toxic") + F.col("other")) / everything
    odds = lambda own, n: F.log((F.col(own) + prior) / (n + PRIOR_TOKENS - F.col(own) - prior))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    scored = counts.where("toxic > 2").select(
        "token", (odds("toxic", n_toxic) - odds("other", n_other) - CAUTION * spread).alias("score"))
    best = scored.where(F.col("score") >= LEAST_SCORE).toPandas()
    best = best.assign(token=best["token"].to_numpy(np.int64).view(np.uint64)).sort_values("token")
    return best["token"].to_numpy(), best["score"].to_numpy(float)


def _rate(hits: np.ndarray, n: float) -> float:
    """The positive solution of `mean(exp(rate * score)) = 1` over `n` tokens, of which only `hits` score above zero."""
    excess = lambda rate: float(np.sum(np.exp(rate * hits)) + (n - len(hits)) * np.exp(-rate * TOKEN_COST) - n)
    low, high = 1e-6, 20.0
    if excess(high) < 0 or excess(low) > 0:
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    return high


def _segments(texts: pa.Array, tokens: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray, list]]:
    """Per text, its number of words, the scores above zero and the maximal segments."""
    words, bounds = _tokens(texts)
    best = np.zeros(words.shape[1])
    if len(tokens):
        for row in words:
            at = np.minimum(np.searchsorted(tokens, row), len(tokens) - 1)
            np.maximum(best, np.where(tokens[at] == row, scores[at], 0), out=best)
    hits = np.flatnonzero(best)
    parts = np.searchsorted(hits, bounds)
    for start, stop, low, high in zip(bounds[:-1], bounds[1:], parts[:-1], parts[1:]):
        own = hits[low:high]
        yield int(stop - start), best[own], maximal_segments(own - start, best[own])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic curve, by Newton's method."""
    design, weights = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """The model of `sample(label, text)`; without texts of both classes it calls nothing toxic."""
    sample = sample.persist()
    tokens, scores = _lexicon(sample)
    numbers = pa.list_(pa.float64())

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            n, hits, segments = zip(*_segments(batch.column(1), tokens, scores))
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.float64()), pa.array(hits, numbers),
                 pa.array([[score for _, _, score in x] for x in segments], numbers)], ["label", "n", "hits", "segments"])

    rows = sample.mapInArrow(best, "label int, n double, hits array<double>, segments array<double>").toPandas()
    sample.unpersist()
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return ToxicityModel(tokens[:0], scores[:0], 1.0, 0.0, 1.0, -10.0)
    others = rows[y == 0]
    rate = _rate(np.concatenate([np.asarray(x, float) for x in others["hits"]]), float(others["n"].sum()))
    sizes = np.log(np.maximum(rows["n"].to_numpy(float), 1))
    tops = np.array([rate * max(s, default=0.0) for s in rows["segments"]])
    clean = (y == 0) & (tops > 0)
    # The mean of an extreme-value distribution lies Euler's constant above its mode.
    log_scale = float(np.mean(tops[clean] - sizes[clean]) - np.euler_gamma) if clean.any() else 0.0
    log_scale = min(log_scale, 0.0)
    total = np.array([_surprise(rate * np.asarray(s, float), size, log_scale) for s, size in zip(rows["segments"], sizes)])
    return ToxicityModel(tokens, scores, rate, log_scale, *_logistic(total, y))


def _surprise(segments: np.ndarray, log_size: float, log_scale: float) -> float:
    """Nats by which the significant segments of a text exceed what its length explains, damped."""
    own = segments - log_size - log_scale
    return float(np.log1p(own[own >= SIGNIFICANT].sum()))


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of `docs(doc_id, text)`: `doc_id, score, passages`.

    `passages` lists every significant segment as (first token, last token,
    surprise), tokens being runs of letters and digits counted from 0.  A null or
    empty text has none and gets the score of a text without findings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("surprise", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_batches(batches):
            totals, passages = [], []
            for n, _, segments in _segments(batch.column(1), model.tokens, model.scores):
                size = float(np.log(max(n, 1)))
                totals.append(_surprise(np.array([model.rate * s for _, _, s in segments]), size, model.log_scale))
                told = [(a, b, model.rate * s - size - model.log_scale) for a, b, s in segments]
                passages.append([dict(zip(("first", "last", "surprise"), x)) for x in told if x[2] >= SIGNIFICANT])
            yield pa.record_batch([batch.column(0), pa.array(model.probability(np.array(totals))), pa.array(passages, pa.list_(passage))],
                                  ["doc_id", "score", "passages"])

    return texts_of(docs, "doc_id").mapInArrow(
        score, "doc_id long, score double, passages array<struct<first: long, last: long, surprise: double>>")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of `docs`, learned from `labels(doc_id, toxic)` outside the held-out fold.

    Returns `doc_id, held_out, score, predicted, passages`.
    """
    model = fit_toxicity(training_texts(docs, labels, "toxic", fold(F.col("doc_id"), FOLDS) != HELD_FOLD))
    return toxic_passages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def toxicity_job(spark, data_dir: str) -> DataFrame:
    """Toxicity scores of the `documents` table."""
    return toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
