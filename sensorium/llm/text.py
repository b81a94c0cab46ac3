"""Words, shingles and folds of texts, computed on whole Arrow batches with numpy.

A word is a run of characters outside `[\\x20\\x09-\\x0D]`, with A-Z lower-cased.
Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# Bytes hashed at once, each of which takes some 40 bytes of memory; only a single longer word needs more.
_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
# Bytes that belong to words: all but white space, or only letters, digits and non-ASCII characters.
TOKEN_BYTES = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
LETTER_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo `folds`."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def text_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose last-column texts hold at most `max_bytes`, or one row."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _grown(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        steps = np.full(max(length, 1 << 16), _BASE, np.uint64)
        steps[0] = 1
        _powers["up"] = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _powers["down"] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, A-Z lower-cased, and where each text begins and ends."""
    joined = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32), bounds - bounds[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = TOKEN_BYTES, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words begin and end.

    With `stem`, only that many bytes of each word count.
    """
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = word_bytes[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    word_bounds = np.searchsorted(starts, bounds)
    if stem:
        ends = np.minimum(ends, starts + stem)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, origin + _WINDOW, "right")))
        part = raw[origin : ends[last - 1]]
        up, down = _grown(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        begin = starts[first:last] - origin
        hashes[first:last] = (sums[ends[first:last] - origin] - sums[begin]) * down[begin]
        first = last
    return mixed(hashes), word_bounds


def substring_hashes(words: list[bytes]):
    """A function from row numbers, a first and a last position to the hashes of those parts of the words.

    A part has the hash that `word_hashes` gives it as a word of its own.
    """
    joined = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum([0, *map(len, words)])[:-1]
    up, down = _grown(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[: len(joined)], out=sums[1:])

    def part(rows: np.ndarray, first: int, last: int) -> np.ndarray:
        begin = starts[rows] + first
        return mixed((sums[starts[rows] + last] - sums[begin]) * down[begin])

    return part


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles of five words.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    factors = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    rows = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        rows += words[k : k + count] * factors[k]
    rows = mixed(rows)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        size = stop - start
        if size >= SHINGLE_WORDS:
            yield np.unique(rows[start : stop - SHINGLE_WORDS + 1])
        elif size:
            yield mixed(np.array([np.sum(words[start:stop] * factors[:size]) + np.uint64(size)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def texts_of(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns of `docs` with the text last, as the batch helpers expect it."""
    return docs.select(*columns, F.col("text").cast("string").alias("text"))
