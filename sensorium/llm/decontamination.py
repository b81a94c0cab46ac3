"""Benchmark passages in a corpus, found by latent semantic retrieval and checked word by word.

1. Terms are the benchmark's words but for its most common ones.  One pass over the
   corpus counts in how many passages each occurs and multiplies the passages' Gram
   matrix with a few random vectors.  From that sketch follow the leading singular
   vectors of the TF-IDF passages (a randomised SVD in its single-pass form).
2. A second pass projects overlapping passages on them and measures how much of each
   benchmark item they hold along the item's own direction.  Unlike a cosine, this
   doesn't sink with what else a passage holds.  An item longer than a passage is
   looked for in parts.
3. Near an item, the longest common subsequence of words decides: nearly all of the
   item in order is a copy.  A smaller part is a paraphrase if the item's answer, or
   its last sentence where it has none, is there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.text import LETTER_BYTES, text_batches, texts_of, word_hashes

# Latent dimensions: at least and at most, and items for each one in between.
RANK, MOST_RANK, ITEMS_A_RANK = 64, 256, 16
WINDOW_WORDS, STRIDE_WORDS = 48, 16
# Length that a passage must have along an item's direction, as a part of the item's own.
LATENT_SHARE = 0.4
# Words in a larger part of the items are no terms.
COMMON_SHARE = 0.02
# Part of an item's distinct terms that a passage must hold to be compared word by word.
TERM_SHARE = 0.4
COPY_SHARE, PARAPHRASE_SHARE, ANSWER_SHARE = 0.8, 0.6, 0.6
# Items compared in one pass over the corpus; a larger benchmark takes several.
ITEMS_AT_ONCE = 20_000
# Bytes of text that a task works on at once; hashing takes many times as much memory.
TEXT_BYTES = 1 << 20


@dataclass(frozen=True)
class Items:
    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted hashes

    def term_numbers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `words` are terms, and their numbers."""
        at = np.minimum(np.searchsorted(self.terms, words), max(0, len(self.terms) - 1))
        hits = np.flatnonzero(self.terms[at] == words) if len(self.terms) else np.zeros(0, np.int64)
        return hits, at[hits]


def _hashed(texts: list[str]) -> list[np.ndarray]:
    words, bounds = word_hashes(pa.array(texts, pa.string()), LETTER_BYTES)
    return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def benchmark_items(rows: list, answers: list[str | None]) -> Items:
    """Items of `(item_id, text)` rows; those without words are left out."""
    texts = [row[1] or "" for row in rows]
    last = [answer or re.split(r"(?<=[.?!])\s+|\n", text.strip())[-1] for text, answer in zip(texts, answers)]
    words = _hashed(texts)
    kept = [i for i, found in enumerate(words) if len(found)]
    ends = _hashed(last)
    every = np.concatenate([np.unique(words[i]) for i in kept]) if kept else np.zeros(0, np.uint64)
    terms, items = np.unique(every, return_counts=True)
    specific = terms[items <= max(2, COMMON_SHARE * len(kept))]
    # An item of common words only keeps them all as terms.
    plain = [words[i] for i in kept if not np.isin(words[i], specific).any()]
    return Items([rows[i][0] for i in kept], [words[i] for i in kept], [ends[i] for i in kept],
                 np.unique(np.concatenate([specific, *plain])))


def _parts(items: Items) -> tuple[np.ndarray, list[np.ndarray]]:
    """The items in even parts of at most `WINDOW_WORDS` words: each part's item and its terms; every part has some."""
    of, terms = [], []
    for item, words in enumerate(items.words):
        for part in np.array_split(words, -(-len(words) // WINDOW_WORDS)):
            found = np.unique(items.term_numbers(part)[1])
            if len(found):
                of.append(item)
                terms.append(found)
    return np.array(of), terms


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; for integers, sorting is faster than `np.unique`."""
    keys = np.sort(keys)
    return keys[_runs(keys)]


def _run_sums(rows: np.ndarray, picked: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of `rows[picked]` over each run of `picked` that begins at `first`; for many short runs.

    It adds the k-th rows of all runs at once, so the picked rows are never held together.
    """
    lengths = np.diff(np.append(first, len(picked)))
    sums = rows[picked[first]]
    for k in range(1, int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > k)
        sums[longer] += rows[picked[first[longer] + k]]
    return sums


def latent_space(docs: DataFrame, items: Items, rank: int) -> np.ndarray:
    """A row per term: its inverse passage frequency times its place in the latent space."""
    size = len(items.terms)
    rank = min(rank, size)
    test = np.random.default_rng(0).standard_normal((size, rank)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((items, test))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, test = shared.value
        total, times, passages = np.zeros((size, rank), np.float32), np.zeros(size, np.int64), 0
        for batch in text_batches(batches, TEXT_BYTES):
            words, bounds = word_hashes(batch.column(0), LETTER_BYTES)
            hits, terms = items.term_numbers(words)
            # Passages for counting are consecutive pieces of each text.
            doc = np.searchsorted(bounds, hits, "right") - 1
            pieces = -(-np.diff(bounds) // WINDOW_WORDS)
            before = np.concatenate(([0], np.cumsum(pieces)))
            passages += int(before[-1])
            pair = _distinct((before[doc] + (hits - bounds[doc]) // WINDOW_WORDS) * size + terms)
            if not len(pair):
                continue
            passage, term = pair // size, pair % size
            first = _runs(passage)
            sums = _run_sums(test, term, first)
            of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(pair))))
            order = np.argsort(term, kind="stable")
            starts = _runs(term[order])
            own = term[order][starts]
            total[own] += np.add.reduceat(sums[of[order]], starts, axis=0)
            times[own] += np.diff(np.append(starts, len(pair)))
        used = np.flatnonzero(times)
        yield pa.record_batch(
            [pa.array(np.append(used, -1)), pa.array(np.append(times[used], passages)),
             pa.array([*map(np.ndarray.tolist, total[used]), []], pa.list_(pa.float32()))], ["term", "times", "row"])

    parts = texts_of(docs).mapInArrow(sketch, "term long, times long, row array<float>")
    columns = [F.sum(F.get("row", F.lit(k)).cast("double")).alias(f"y{k}") for k in range(rank)]
    found = parts.groupBy("term").agg(F.sum("times").alias("times"), *columns).toPandas().set_index("term")
    passages = int(found["times"].get(-1, 0))
    found = found[found.index >= 0]
    gram, seen = np.zeros((size, rank)), found.index.to_numpy(int)
    gram[seen] = found[[f"y{k}" for k in range(rank)]].to_numpy(float)
    rarity = np.zeros(size)
    # The 1 keeps an item in sight that most passages hold.
    rarity[seen] = 1 + np.log((1 + passages) / found["times"].to_numpy(float))
    # K = A'A with A the TF-IDF passages is close to Y (T'Y)^-1 Y' for Y = K T, and Y is the counts' sketch times rarity.
    weighted, core = gram * rarity[:, None], test.T.astype(float) @ gram
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    real = values > 1e-9 * max(values.max(initial=0), 1e-300)
    left, _, _ = np.linalg.svd(weighted @ (vectors[:, real] / np.sqrt(values[real])), full_matrices=False)
    return (rarity[:, None] * left).astype(np.float32)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of `item`."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    state = full
    for word in text.tolist():
        matches = state & places.get(word, 0)
        if matches:
            state = ((state + matches) | (state - matches)) & full
    return len(item) - state.bit_count()


def _held_terms(terms: np.ndarray, begins: np.ndarray, counts: np.ndarray, item: np.ndarray,
                item_terms: np.ndarray, size: int) -> np.ndarray:
    """How many of its item's terms each candidate passage holds; `item_terms` are sorted item-term keys."""
    if not len(begins):
        return counts
    ends = np.cumsum(counts)
    each = np.arange(ends[-1]) + np.repeat(begins - ends + counts, counts)
    keys = np.repeat(item, counts) * size + terms[each]
    at = np.minimum(np.searchsorted(item_terms, keys), len(item_terms) - 1)
    return np.add.reduceat((item_terms[at] == keys).astype(np.int64), ends - counts)


def _leaks(words: np.ndarray, near: np.ndarray, item: np.ndarray, answer: np.ndarray) -> tuple[float, int] | None:
    """The best share of `item` found around the words at `near`, and where, if it is a copy or a paraphrase."""
    best, done = None, -1
    # A long item is near at many places in a row; one region serves those within a quarter of its length.
    reach = len(item) // 4 // STRIDE_WORDS * STRIDE_WORDS
    for start in near.tolist():
        if start <= done:
            continue
        done = start + reach
        first = max(0, start - len(item))
        region = words[first : done + WINDOW_WORDS + len(item)]
        share = common_subsequence(item, region) / len(item)
        if best is None or share > best[0]:
            told = share >= COPY_SHARE or share >= PARAPHRASE_SHARE and len(answer) and (
                common_subsequence(answer, region) >= ANSWER_SHARE * len(answer))
            best = (share, start) if told else best
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rank: int | None = None) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds: `doc_id, item_id, share, at_word`.

    `share` is the part of the item's words found in order and `at_word` the first
    word of the passage.  `benchmark(item_id, text)` may have an `answer` column.  It
    is the query set, so it is read on the driver and compared in blocks of
    `ITEMS_AT_ONCE`.  Without `rank`, the latent space grows with the block.  Null or
    empty texts on either side match nothing.  Repeated documents each have their pairs,
    repeated items count once.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer).distinct().orderBy("item_id", "text").collect()
    found = None
    for start in range(0, max(1, len(rows)), ITEMS_AT_ONCE):
        block = rows[start : start + ITEMS_AT_ONCE]
        part = _block_leaks(docs, benchmark_items([r[:2] for r in block], [r[2] for r in block]), rank)
        found = part if found is None else found.union(part)
    return found


def _block_leaks(docs: DataFrame, items: Items, rank: int | None) -> DataFrame:
    schema = "doc_id long, item_id long, share double, at_word long"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    space = latent_space(docs, items, rank or min(MOST_RANK, max(RANK, len(items.ids) // ITEMS_A_RANK)))
    part_items, part_terms = _parts(items)
    targets = np.stack([space[terms].sum(axis=0) for terms in part_terms])
    targets /= np.maximum((targets**2).sum(axis=1, keepdims=True), 1e-12)
    shared = docs.sparkSession.sparkContext.broadcast((items, space, targets.astype(np.float32), part_items, part_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space, targets, part_items, part_terms = shared.value
        term_counts = np.array([len(terms) for terms in part_terms])
        item_terms = np.concatenate([k * len(items.terms) + terms for k, terms in enumerate(part_terms)])
        least = min(2, int(term_counts.min()))
        spans = WINDOW_WORDS // STRIDE_WORDS
        rows = max(1, (1 << 21) // len(targets))
        for batch in text_batches(batches, TEXT_BYTES):
            words, bounds = word_hashes(batch.column(1), LETTER_BYTES)
            hits, terms = items.term_numbers(words)
            doc = np.searchsorted(bounds, hits, "right") - 1
            steps = np.diff(bounds) // STRIDE_WORDS + spans
            before = np.concatenate(([0], np.cumsum(steps)))
            # A passage is named by the step it begins at, so a word lies in the passages of the last few steps.
            step = before[doc] + (hits - bounds[doc]) // STRIDE_WORDS + spans - 1
            size = len(items.terms)
            pair = _distinct(np.concatenate([(step - k) * size + terms for k in range(spans)])) if len(hits) else hits
            first = _runs(pair // size)
            long = np.diff(np.append(first, len(pair))) >= least
            answers: dict[tuple[int, int], set[int]] = {}
            if long.any():
                sums = _run_sums(space, pair % size, first)[long]
                passage, counts = (pair // size)[first][long], np.diff(np.append(first, len(pair)))[long]
                begins = first[long]
                for part in range(0, len(sums), rows):
                    row, item = np.nonzero(sums[part : part + rows] @ targets.T >= LATENT_SHARE)
                    able = counts[part + row] >= TERM_SHARE * term_counts[item]
                    row, item = row[able], item[able]
                    held = _held_terms(pair % size, begins[part + row], counts[part + row], item, item_terms, size)
                    enough = held >= TERM_SHARE * term_counts[item]
                    for row, item in zip(row[enough].tolist(), part_items[item[enough]].tolist()):
                        at = int(passage[part + row])
                        of = int(np.searchsorted(before, at, "right")) - 1
                        answers.setdefault((of, item), set()).add(max(0, (at - int(before[of]) - spans + 1) * STRIDE_WORDS))
            names, out = batch.column(0).to_pylist(), []
            for (of, item), near in answers.items():
                leak = _leaks(words[bounds[of] : bounds[of + 1]], np.array(sorted(near)), items.words[item], items.answers[item])
                if leak:
                    out.append((names[of], items.ids[item], *leak))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                  ["doc_id", "item_id", "share", "at_word"])

    return texts_of(docs, "doc_id").mapInArrow(search, schema)


def benchmark_leaks_job(spark, data_dir: str) -> DataFrame:
    """Documents of the `documents` table that hold items of the `benchmark` table."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
