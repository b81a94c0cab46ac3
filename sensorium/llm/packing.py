"""Packing of token sequences: best fit inside partitions, then best fit of what stayed underfull.

Documents are tokenised and end with a separator; only those longer than a
sequence are cut.  Each task packs its own pieces with best-fit decreasing and is
done with every bin that is nearly full.  Underfull bins go on as items of their
own: groups of tasks merge theirs, then groups of groups, until one round is left.

Best fit leaves a group at most one bin that is half full or less, and every later merge
needs such a bin.  So a group carries on that bin and its roomiest others, as many as
there are groups; its remaining bins could not be needed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.tables import staged
from sensorium.llm.text import text_batches, texts_of

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# A bin with at most this share of free room is not worth carrying on.
NEARLY_FULL = 1 / 256
# Pieces that one task packs at once, and underfull bins that meet in one group.
LOCAL_PIECES = 200_000
FAN_IN = 8
_CACHED_WORDS = 2_500_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item under best-fit decreasing; each size is 1 to `capacity`."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []  # (free room, bin), sorted
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(open_bins, (size, -1))
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            insort(open_bins, (room - size, chosen))
    return bins, offsets


# Words of letters and digits that are the same before and after composing characters, and closing marks.
# Apostrophes and the marks of special strings are not among them.
PLAIN_WORD = re.compile(r"([0-9A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{}~]*)")


def _stem(word: bytes) -> tuple[bytes, bytes]:
    """A plain word in lower case and its closing marks; any other word as it is.

    The vocabulary ignores case and always parts letters and digits from marks.  But it
    composes characters first, and knows special strings only as they are written.
    """
    plain = PLAIN_WORD.fullmatch(word.decode("utf-8", "replace"))
    return (plain[1].lower().encode(), plain[2].encode()) if plain else (word, b"")


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """A function from a text's UTF-8 bytes to its ids as little-endian 32-bit integers.

    The vocabulary drops white space and never merges across it, so the ids of a
    text are those of its words in order.  Words are kept with their ids, up to a
    fixed number of words per worker process.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[bytes, bytes] = {}

    def encode(texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        unseen = {word for words in split for word in words}.difference(known)
        new = {word: (word, b"") if word.isalnum() and word.islower() else _stem(word) for word in unseen}
        stems = list({stem for stem, _ in new.values()}.union(mark for _, mark in new.values()).difference(known))
        found = tokenizer.encode_batch_fast([stem.decode("utf-8", "replace") for stem in stems], add_special_tokens=False)
        extra = {stem: array("I", x.ids).tobytes() for stem, x in zip(stems, found)}
        ids = lambda part: known[part] if part in known else extra[part]
        extra |= {word: ids(stem) + ids(mark) for word, (stem, mark) in new.items() if word not in extra}
        if len(known) + len(extra) <= _CACHED_WORDS:
            known.update(extra)
            extra = {}
        look_up = (lambda word: known.get(word) or extra.get(word, b"")) if extra else known.__getitem__
        return [b"".join(map(look_up, words)) for words in split]

    return encode


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenised pieces placed in bins of their own task.

    Returns `doc_id, piece, start, length, ids_crc32, bin, place`: the piece's
    tokens begin `start` ids into its document and `place` ids into its bin.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([SEPARATOR], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(definition.value)
        next_bin = TaskContext.get().partitionId() << 36
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_bin
            doc, piece, start, length, crc = map(list, zip(*held))
            bins, offsets = best_fit(np.array(length), capacity)
            out = pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(bins + next_bin), pa.array(offsets)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "bin", "place"])
            next_bin += int(bins.max()) + 1
            held.clear()
            return out

        for batch in text_batches(batches, 1 << 22):
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    held.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if len(held) >= LOCAL_PIECES:
                yield packed()
        if held:
            yield packed()

    return texts_of(docs, "doc_id").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, place long")


def _merged(bins: DataFrame, capacity: int) -> DataFrame:
    """Best fit of underfull `bins(bin, size, team)` inside each team: `bin, into, shift`."""
    def merge(table: pa.Table) -> pa.Table:
        names = table.column("bin").to_numpy()
        chosen, offsets = best_fit(table.column("size").to_numpy(), capacity)
        leaders = np.empty(int(chosen.max()) + 1, np.int64)
        leaders[chosen[offsets == 0]] = names[offsets == 0]
        return pa.table({"bin": names, "into": leaders[chosen], "shift": offsets})

    return bins.groupBy("team").applyInArrow(merge, "bin long, into long, shift long")


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document of `docs(doc_id, text)` in sequences of at most `capacity` tokens.

    Returns a row per piece: `doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`.  A document is its ids and a separator; a null or empty text is the
    separator alone.  Only documents longer than a sequence are cut.  Offsets in a
    sequence start at 0 and leave no gap.  Repeated rows are packed each for itself.
    """
    placed = staged(pieces(docs, tokenizer_path, capacity), "pieces")
    roomiest = Window.partitionBy("team").orderBy("size", "bin")
    sizes = placed.groupBy("bin").agg(F.sum("length").alias("size"))
    room = max(1, int(capacity * NEARLY_FULL))
    # A task's bins begin at its number times 2^36, so neighbouring tasks form a team.
    team = F.shiftright("bin", 36)
    under = staged(sizes.where(F.col("size") < capacity - room).withColumn("team", team), "underfull")
    moves = None
    teams = (under.agg(F.max("team")).first()[0] or 0) + 1
    while True:
        teams = -(-teams // FAN_IN)
        under = under.withColumn("team", F.floor(F.col("team") / FAN_IN))
        step = staged(_merged(under, capacity), "merged-bins")
        moves = step if moves is None else staged(
            moves.withColumnsRenamed({"into": "middle", "shift": "first"})
            .join(step.withColumnRenamed("bin", "middle"), "middle", "left")
            .select("bin", F.coalesce("into", "middle").alias("into"),
                    (F.col("first") + F.coalesce("shift", F.lit(0))).alias("shift")), "moved-bins")
        if teams <= 1:
            break
        filled = under.join(step, "bin").groupBy("into").agg(F.sum("size").alias("size"), F.first("team").alias("team"))
        under = filled.where(F.col("size") < capacity - room).withColumnRenamed("into", "bin")
        under = staged(under.withColumn("n", F.row_number().over(roomiest)).where(F.col("n") <= teams + 1).drop("n"), "underfull")
    return placed.join(moves, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_sequences_job(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The `documents` table packed into training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json")
