"""Text probabilities from a subword lattice over an existing vocabulary.

Words come from the training texts' word counts or are spelled out of the pieces of a
tokenizer's vocabulary.  Spelling sums over all segmentations of a word by a forward
recursion in log space.  A first piece is drawn from the pieces that begin words; each
further one from the rest or a stop.  Their weights are counted on the corpus' own
distinct words, since spelling is for words that are new or rare.  Absolute discounting
shares the probability between both ways, so the words' probabilities sum to one.

A text has its own taste in words: it repeats some that are rare elsewhere.  Its words
are therefore drawn from a distribution of its own, itself drawn from a Dirichlet
distribution around the corpus' one, and the score sums over all of them.

Texts look up frequent words in a table whose size has a fixed bound and all others
by a join, so no task needs the whole vocabulary of the corpus.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import staged
from sensorium.llm.text import fold, mixed, text_batches, texts_of, word_hashes

FOLDS, HELD_FOLD = 10, 0
DISCOUNT = 0.6
# Weight of the corpus against a text's own words, in words.
CONCENTRATION = 1000.0
# A word is frequent if it makes up one in so many training tokens; there can't be more of them.
MAX_FREQUENT = 1 << 20
_COUNTED_WORDS = 1 << 20
# Longer words are spelled one by one, along the pieces that match; shorter ones many at a time.
_LONG_WORD = 64
_SPACE = "▁"
END = b""


def log_gamma(x, log=np.log):
    """Natural log of the gamma function for `x` above 0, an array, or a column with `log=F.log`."""
    # Stirling's series is exact enough from 8 on, and gamma(x + 8) = gamma(x) * x * ... * (x + 7).
    below = x
    for k in range(1, 8):
        below = below * (x + k)
    y = x + 8
    return (y - 0.5) * log(y) - y + 0.5 * float(np.log(2 * np.pi)) + 1 / (12 * y) - 1 / (360 * y * y * y) + (
        1 / (1260 * y * y * y * y * y)) - log(below)


def word_counts(docs: DataFrame) -> DataFrame:
    """`(word, times)` over all rows of `docs(trains, text)`; words outside training have 0.

    The empty word stands for the end of a text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def report() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])

        for batch in text_batches(batches, 1 << 22):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for trains, text in zip(batch.column(0).to_pylist(), texts):
                words = (text or b"").lower().split()
                if trains:
                    counts.update(words)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(words, 0))
            if len(counts) >= _COUNTED_WORDS:
                yield report()
                counts.clear()
        if counts:
            yield report()

    return docs.select("trains", "text").mapInArrow(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


class Speller:
    """Log probabilities of lower-case words spelled in all ways from weighted pieces."""

    def __init__(self, pieces: list[str], counts: np.ndarray):
        first, rest, single = {}, {}, {}
        for piece, count in zip(pieces, counts.tolist()):
            byte = len(piece) == 6 and piece.startswith("<0x")
            key = bytes([int(piece[3:5], 16)]) if byte else piece.removeprefix(_SPACE).encode()
            if key != key.lower():
                continue  # words are in lower case
            if byte:
                single[key] = count + 0.1
            elif piece.startswith(_SPACE):
                first[key] = count + 0.1
            elif not piece.startswith("<"):
                rest[key] = count + 0.1
        words = max(1.0, sum(first.values()))
        for byte, count in single.items():
            rest[byte] = rest.get(byte, 0) + count
        onward = sum(rest.values()) + words
        self.stop = float(np.log(words / onward))
        self.first_shares = {k: v / words for k, v in first.items()}
        self.rest_shares = {k: v / onward for k, v in rest.items()}
        self.first, self.rest = self._table(self.first_shares), self._table(self.rest_shares)
        self.lengths = sorted({len(k) for k in (*first, *rest) if k})
        # Beginnings of pieces: no longer piece matches where the text leaves them.
        self.beginnings = {k[:n] for k in rest for n in range(1, len(k) + 1)}

    @staticmethod
    def _table(shares: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        keys, _ = word_hashes(pa.array([k for k in shares if k], pa.binary()), np.ones(256, bool))
        logs = np.log([v for k, v in shares.items() if k])
        order = np.argsort(keys)
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint64(44)] = True
        return keys[order], logs[order], seen, float(np.log(shares.get(b"", 1e-300)))

    @staticmethod
    def _look_up(table, hashes: np.ndarray) -> np.ndarray:
        keys, logs, seen, _ = table
        found = np.full(len(hashes), -np.inf)
        maybe = np.flatnonzero(seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
        real = keys[at] == hashes[maybe]
        found[maybe[real]] = logs[at[real]]
        return found

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, summed over all its segmentations."""
        from sensorium.llm.text import substring_hashes

        result = np.empty(len(words))
        lengths = np.array([len(word) for word in words], np.int64)
        for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
            result[i] = self._long_word(words[i])
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] <= _LONG_WORD]
        start = 0
        while start < len(order):
            # Words of like length go together, fewer of them the longer they are.
            longest = max(16, 2 * int(lengths[order[start]]))
            stop = min(start + max(1, (1 << 20) // longest), int(np.searchsorted(lengths[order], longest, "right")))
            group = order[start:stop]
            hashed = substring_hashes([words[i] for i in group])
            size = lengths[group]
            ways = np.full((len(group), int(size.max()) + 1), -np.inf)
            ways[:, 0] = self.first[3]  # a first piece of only the word mark
            for end in range(1, ways.shape[1]):
                own = np.flatnonzero(size >= end)
                total = np.full(len(own), -np.inf)
                for length in self.lengths:
                    if length > end:
                        break
                    hashes = hashed(own, end - length, end)
                    total = np.logaddexp(total, ways[own, end - length] + self._look_up(self.rest, hashes))
                    if length == end:
                        total = np.logaddexp(total, self._look_up(self.first, hashes))
                ways[own, end] = total
            result[group] = ways[np.arange(len(group)), size] + self.stop
            start = stop
        return result


    def _long_word(self, word: bytes) -> float:
        """The same for one word, in time that grows with its length.

        Sums are kept in proportion to the greatest recent one, so they neither vanish
        nor overflow.
        """
        longest = self.lengths[-1]
        ways = [0.0] * (len(word) + longest + 1)
        ways[0] = self.first_shares.get(b"", 0.0)
        for piece in (word[:n] for n in self.lengths):
            ways[len(piece)] = self.first_shares.get(piece, 0.0)
        scale, shares, beginnings = 0.0, self.rest_shares, self.beginnings
        for at in range(len(word)):
            if at % 32 == 0:
                top = max(ways[at : at + longest + 1])
                if not top:
                    return -np.inf
                scale += np.log(top)
                ways[at : at + longest + 1] = [way / top for way in ways[at : at + longest + 1]]
            if not ways[at]:
                continue
            end = at + 1
            while (piece := word[at:end]) in beginnings and end <= len(word):
                if piece in shares:
                    ways[end] += ways[at] * shares[piece]
                end += 1
        return float(np.log(ways[len(word)]) + scale + self.stop) if ways[len(word)] else -np.inf


def _speller(words: DataFrame, vocabulary_path: str) -> Speller:
    """The vocabulary's pieces weighted by how often they occur in the distinct training words."""
    import sentencepiece

    with open(vocabulary_path, "rb") as file:
        data = file.read()
    shared = words.sparkSession.sparkContext.broadcast(data)
    model = sentencepiece.SentencePieceProcessor(model_proto=data)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        totals = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            texts = [word.decode("utf-8", "replace") for word in batch.column(0).to_pylist()]
            found = model.encode(texts, num_threads=1, return_type="numpy")
            totals += np.bincount(np.concatenate(found), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], ["piece", "times"])

    seen = words.where("times > 0 and length(word) > 0").select("word")
    found = seen.mapInArrow(count, "piece long, times long").groupBy("piece").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(model.get_piece_size())
    counts[found["piece"].to_numpy(int)] = found["times"].to_numpy(float)
    return Speller([model.id_to_piece(i) for i in range(len(counts))], counts)


def text_probabilities(docs: DataFrame, vocabulary_path: str, folds: int = FOLDS, held_fold: int = HELD_FOLD) -> DataFrame:
    """Per row of `docs(doc_id, text)`, how probable its words and its end are.

    Returns `doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`.
    Both scores are log10 of the text's probability: `score` by this model,
    `base_score` by add-0.1 smoothed word counts.  Rows in the held-out fold are
    scored but not learned from.  A null or empty text is just an end.
    """
    spark = docs.sparkSession
    trains = fold(F.col("doc_id"), folds) != held_fold
    source = texts_of(docs, "doc_id", trains.alias("trains"))
    counts = staged(word_counts(source), "word-counts")
    n, distinct = counts.where("times > 0").agg(F.sum("times"), F.count("*")).first()
    n, distinct = n or 0, distinct or 0
    speller = spark.sparkContext.broadcast(_speller(counts, vocabulary_path))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = batch.column(0), batch.column(1).to_numpy().astype(float)
            hashes = mixed(word_hashes(words, np.ones(256, bool))[0])
            real = np.array([len(word) > 0 for word in words.to_pylist()], bool)
            keys = np.zeros(len(words), np.uint64)
            keys[real] = hashes
            spelled = np.full(len(words), -np.inf)
            spelled[real] = speller.value.log_probability([w for w in words.to_pylist() if w])
            kept = np.log(np.maximum(times - DISCOUNT, 1e-300) / max(n, 1))
            shared = np.log(max(DISCOUNT * distinct, 1e-9) / max(n, 1))
            total = np.logaddexp(np.where(times > 0, kept, -np.inf), shared + spelled)
            total = np.maximum(total, np.log(1e-9 / (n + 1))) if not real.all() else total
            yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column(1), pa.array(total / np.log(10))],
                                  ["word", "times", "weight"])

    weights = staged(counts.mapInArrow(weigh, "word long, times long, weight double"), "word-weights")
    often = weights.where(F.col("times") > max(3, n / MAX_FREQUENT)).toPandas().sort_values("word")
    table = spark.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("word", "times", "weight")))
    end = weights.where("word = 0").first()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, times, weight = table.value
        prior = CONCENTRATION * 10.0**weight
        row = TaskContext.get().partitionId() << 36
        for batch in text_batches(batches, 1 << 22):
            hashes, bounds = word_hashes(batch.column(2))
            keys, doc = mixed(hashes).view(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            # Each text's distinct words with how often it has them.
            order = np.lexsort((keys, doc))
            keys, doc = keys[order], doc[order]
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])))[: len(keys)])
            uses, keys, doc = np.diff(np.append(starts, len(keys))), keys[starts], doc[starts]
            at = np.minimum(np.searchsorted(words, keys), max(0, len(words) - 1))
            often = words[at] == keys if len(words) else np.zeros(len(keys), bool)
            known, k = at[often], uses[often]
            total = lambda values: pa.array(np.bincount(doc[often], values, batch.num_rows).astype(float))
            rest = np.flatnonzero(~often)
            ends = np.searchsorted(doc[rest], np.arange(batch.num_rows + 1)).astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(keys[rest]), pa.array(uses[rest].astype(np.int64))], ["word", "uses"])
            yield pa.record_batch(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column(0), pa.array(np.diff(bounds) + 1),
                 total(k), total(k * np.log10(times[known] + 0.1)),
                 total(log_gamma(k + prior[known]) - log_gamma(prior[known])), pa.ListArray.from_arrays(pa.array(ends), rare)],
                ["row", "doc_id", "n_tokens", "known", "base", "model", "rest"])
            row += batch.num_rows

    found = staged(source.mapInArrow(
        score, "row long, doc_id long, n_tokens long, known double, base double, model double, rest array<struct<word: long, uses: long>>"),
        "scored-texts")
    prior = CONCENTRATION * F.pow(F.lit(10.0), F.col("weight"))
    rare = found.select("row", F.inline("rest")).join(weights, "word").groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("uses")).otherwise(0)).alias("more_known"),
        F.sum(F.col("uses") * F.log10(F.col("times") + 0.1)).alias("more_base"),
        # A word's first use has the odds `prior`, which may be too small to tell apart from 0 in a sum.
        F.sum(F.log(F.lit(CONCENTRATION)) + F.col("weight") * float(np.log(10)) + F.when(F.col("uses") > 1, (
            log_gamma(F.col("uses") + prior, F.log) - log_gamma(1 + prior, F.log))).otherwise(0.0)).alias("more_model"))
    end_times, end_weight = (end["times"], end["weight"]) if end else (0, 0.0)
    sum_of = lambda a, b, c: F.col(a) + F.coalesce(F.col(b), F.lit(0)) + F.lit(c)
    drawn = log_gamma(F.lit(CONCENTRATION), F.log) - log_gamma(F.col("n_tokens") + CONCENTRATION, F.log)
    ended = float(np.log(CONCENTRATION) + end_weight * np.log(10))
    return found.drop("rest").join(rare, "row", "left").select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_fold).alias("held_out"), "n_tokens",
        sum_of("known", "more_known", int(end_times > 0)).cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (sum_of("base", "more_base", float(np.log10(end_times + 0.1)))
         - F.col("n_tokens") * float(np.log10(max(n + 0.1 * (distinct + 1), 0.1)))).alias("base_score"),
        ((sum_of("model", "more_model", ended) + drawn) / float(np.log(10))).alias("score"))


def text_probabilities_job(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Probabilities of the `documents` table's texts."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return text_probabilities(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
