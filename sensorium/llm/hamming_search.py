"""Exact nearest neighbours of binary codes by multi-index hashing with growing radii.

A code is cut into segments, each with its own index.  If two codes differ in at most
`r` bits, some segment of them differs in at most `r` divided by the number of
segments.  The search therefore probes one segment after another with all values at
distance 0, then 1, and so on.  After each probe it knows up to which distance it has
seen every code, and it stops as soon as the k-th best lies within that.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = 10
SEGMENT_BITS = 16
# Codes indexed together in one task.
BLOCK_CODES = 1 << 17


@lru_cache(maxsize=None)
def _masks(distance: int) -> np.ndarray:
    """All segment values with `distance` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), distance)], np.uint16)


def sign_codes(vectors: Column) -> Column:
    """A binary code with one bit per component: whether it is above zero.  Null for a null or empty vector."""
    bits = F.concat_ws("", F.transform(vectors, lambda v: F.when(v > 0, "1").otherwise("0")))
    padded = F.rpad(bits, F.greatest(F.lit(1), F.ceil(F.size(vectors) / SEGMENT_BITS)).cast("int") * SEGMENT_BITS, "0")
    parts = F.transform(F.sequence(F.lit(0), (F.length(padded) / SEGMENT_BITS).cast("int") - 1), lambda k: F.lpad(
        F.conv(padded.substr(k * SEGMENT_BITS + 1, F.lit(SEGMENT_BITS)), 2, 16), SEGMENT_BITS // 4, "0"))
    return F.when(F.size(vectors) > 0, F.unhex(F.concat_ws("", parts)))


class SegmentIndex:
    """Codes of one length, sorted by each of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.orders = [np.argsort(codes[:, s], kind="stable") for s in range(codes.shape[1])]
        self.values = [codes[order, s] for s, order in enumerate(self.orders)]

    def nearest(self, query: np.ndarray, k: int, skip: int | None = None) -> list[tuple[int, int]]:
        """The `k` nearest as (distance, id), ties by id, without the id `skip`."""
        segments = len(self.orders)
        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for segment in range(segments):
                probes = query[segment] ^ _masks(radius)
                low = np.searchsorted(self.values[segment], probes, "left")
                counts = np.searchsorted(self.values[segment], probes, "right") - low
                ends = np.cumsum(counts)
                rows = self.orders[segment][np.arange(ends[-1]) + np.repeat(low - ends + counts, counts)]
                new = np.setdiff1d(rows, found)
                new = new[self.ids[new] != skip] if skip is not None else new
                far = np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)
                found, distances = np.concatenate((found, new)), np.concatenate((distances, far))
                if len(found) > k:
                    best = np.lexsort((self.ids[found], distances))
                    # Every code up to this distance has been seen.
                    if distances[best[k - 1]] <= segments * radius + segment:
                        return [(int(distances[b]), int(self.ids[found[b]])) for b in best[:k]]
        best = np.lexsort((self.ids[found], distances))[:k]
        return [(int(distances[b]), int(self.ids[found[b]])) for b in best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, block_codes: int = BLOCK_CODES) -> DataFrame:
    """The `k` nearest rows of `codes(id, code)` for every row of `queries(id, code)`.

    Returns `query_id, rank, id, distance`; ties go to the smaller id.  A query does
    not find its own id.  Only codes of equal length are compared, and null ids or
    codes take no part.  Codes are dealt evenly over blocks whatever their values, so
    a very common code burdens no task, and each block answers every query exactly.
    Repeated rows count once.
    """
    valid = "id is not null and length(code) > 0"
    codes = codes.where(valid).select(F.col("id").cast("long"), "code")
    queries = queries.where(valid).select(F.col("id").cast("long").alias("query_id"), "code").distinct()
    blocks = max(1, -(-codes.count() // block_codes))
    dealt = codes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        read = lambda table: np.array(table.column("code").to_pylist(), object)
        # Repeated rows have equal ids, so they are in one block.
        index = index.group_by(["id", "code"]).aggregate([])
        own, wanted = read(index), read(asked)
        for length in {len(code) for code in own} & {len(code) for code in wanted}:
            same = np.array([len(code) == length for code in own])
            words = np.frombuffer(b"".join(own[same]), ">u2").astype(np.uint16).reshape(-1, length // 2)
            table = SegmentIndex(words, index.column("id").to_numpy()[same])
            for name, code in zip(asked.column("query_id").to_pylist(), wanted):
                if len(code) == length:
                    out += [(name, *x) for x in table.nearest(np.frombuffer(code, ">u2").astype(np.uint16), k, name)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "distance": pa.array(columns[1], pa.int32()),
                         "id": pa.array(columns[2], pa.int64())})

    parts = dealt.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(search, "query_id long, distance int, id long")
    best = parts.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("distance", "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.id", "match.distance")


def nearest_embeddings_job(spark, data_dir: str) -> DataFrame:
    """Of the `embeddings` table, the ten nearest sign codes of every row whose id is divisible by 100."""
    codes = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_codes(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"))
