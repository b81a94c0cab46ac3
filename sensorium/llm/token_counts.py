"""Token counts of texts of any length under a SentencePiece BPE vocabulary.

A text longer than `chunk_chars` is encoded in overlapping chunks with character
offsets, so no call sees more than a chunk, and neighbouring encodings are spliced
where they agree.  A boundary is proven stable when it lies before a space that
follows another character: no piece of the vocabulary holds a space after another
character, so no merge can ever cross it, and what stands on one side cannot change
the tokens on the other.  If an overlap has no such boundary in common, the chunk is
encoded again with a wider overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.text import text_batches, texts_of

CHUNK_CHARS = 200_000
OVERLAP_CHARS = 500
TOKEN_LIMIT = 4096
_SPACE = "▁"


@lru_cache(maxsize=4)
def _processor(data: bytes):
    """The loaded model, once per worker process; refuses a vocabulary whose pieces cross words."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
        raise ValueError("a piece of this vocabulary holds a space after another character; texts cannot be cut")
    return model


def _boundaries(model, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Token starts of `text[start:stop]` as positions in `text`, and which of them are stable cuts."""
    spans = model.encode(text[start:stop], return_type="offset_mapping")["offsets"]
    begins = np.array([begin for begin, _ in spans], np.int64) + start
    # A run of spaces may be one piece, so only a space after another character is a cut.
    stable = np.array([start < b < stop and text[b] == " " and text[b - 1] != " " for b in begins.tolist()], bool)
    return begins, stable


def count_tokens(model, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """How many tokens `model` gives for the whole of `text`."""
    if len(text) <= chunk:
        return len(model.encode(text))
    begins, stable = _boundaries(model, text, 0, chunk)
    total, start, stop, width = 0, 0, chunk, overlap
    while stop < len(text):
        # The character before a cut stays in view, as the model marks the start of what it gets.
        first = max(0, start - 1)
        back = max(first, stop - width)
        ahead = min(len(text), back + max(chunk, 2 * (stop - back)))
        more, more_stable = _boundaries(model, text, back, ahead)
        common = np.intersect1d(begins[stable], more[more_stable])
        if len(common):
            cut = int(common[len(common) // 2])
        elif back == first:  # no cut in the whole chunk: the longer encoding replaces it
            cut = start
        else:
            width *= 4
            continue
        total += int(np.searchsorted(begins, cut) - np.searchsorted(begins, start))
        begins, stable, start, stop, width = more, more_stable & (more > cut), cut, ahead, overlap
    return total + len(begins) - int(np.searchsorted(begins, start))


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of `docs(doc_id, text)`: `doc_id, n_bytes, n_tokens, over_limit`.

    Counts the tokens of the whole text without begin, end or other added tokens;
    `over_limit` tells whether they exceed `limit`.  A null text counts as empty.
    `model_path` is read where the job starts and sent to the executors.
    """
    with open(model_path, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(data.value)
        for batch in text_batches(batches, 1 << 21):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            short = [text for text in texts if len(text) <= CHUNK_CHARS]
            counts = iter(model.encode(short, num_threads=1, return_type="numpy")) if short else iter(())
            tokens = [len(next(counts)) if len(text) <= CHUNK_CHARS else count_tokens(model, text) for text in texts]
            sizes = [len(text.encode()) for text in texts]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    counted = texts_of(docs, "doc_id").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the `documents` table under the 32,000-piece BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
