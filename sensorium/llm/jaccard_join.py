"""Exact near-duplicate groups: a similarity join in the metric space of Jaccard distances.

Two documents link when the Jaccard similarity of their shingle sets is at least
`threshold`, so their distance is at most `reach = 1 - threshold`.  The join works
on regions around pivots and never compares documents of unrelated regions:

1. A set is a node, named by its hash, so copies cost nothing further on.
2. Linked sets must meet at single shingles: of their first shingles in one common
   order, a little more than `reach` of each set, they share a known least number.
   The order puts very frequent shingles last.  The smaller of two linked sets shares
   a larger part of itself, so it shows a meeting place even among its very first
   shingles.  A place that is early for no set is no meeting place, which keeps texts
   apart that have most of a template in common but nothing else.  Each meeting place
   takes its smallest early node as pivot, and a document on a boundary belongs to
   several pivots.  Documents with too few places link with nothing and drop out.
3. A pivot's region falls apart in the same way, now with the shingles that are rare
   within the region first.  Distances to a few more pivots split each part into Voronoi
   cells.  By the triangle inequality a document can only link into a cell whose
   pivot is within the cell's radius plus `reach`.  Cells are joined the same way
   until nothing is left or all are known to be connected.
4. A region that exceeds `region_shingles` is dealt out over blocks which all hold
   the pivot.  Documents that a block could not connect to the pivot visit the
   other blocks, so no link between blocks is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.graph import components
from sensorium.llm.tables import staged
from sensorium.llm.text import shingle_sets, text_batches, texts_of

THRESHOLD = Fraction(4, 5)
# Part of a set's shingles that it shows beyond those needed to meet a linked set once.
SPARE = Fraction(1, 32)

# At most this many shingles are put last in the common order (8 MB of hashes).
MAX_FREQUENT = 1 << 20
# Shingles whose repeats are counted together within a task.
_COUNTED = 1 << 22
_PIVOTS = 4


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles that many documents share, most shared last.

    Every task counts all shingles of its documents and reports those that make up
    one in `MAX_FREQUENT` of them.  A shingle with that share of the whole corpus has
    it in some task, and at most `MAX_FREQUENT` shingles can have it, at any size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0

        def report() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= max(2, held / MAX_FREQUENT)
            values = np.concatenate(([0], values[often].view(np.int64)))
            times = np.concatenate(([held], times[often]))
            return pa.record_batch([pa.array(np.arange(len(values)) == 0), pa.array(values), pa.array(times)],
                                   ["is_total", "shingle", "times"])

        for batch in text_batches(batches):
            for shingles in shingle_sets(batch.column(0)):
                sets.append(shingles)
                held += len(shingles)
                if held >= _COUNTED:
                    yield report()
                    sets, held = [], 0
        if held:
            yield report()

    counts = texts_of(docs).mapInArrow(count, "is_total boolean, shingle long, times long")
    counts = staged(counts.groupBy("is_total", "shingle").agg(F.sum("times").alias("times")), "shingle-counts")
    total = counts.where("is_total").agg(F.sum("times")).first()[0] or 0
    most = counts.where(~F.col("is_total") & (F.col("times") > max(3, total / MAX_FREQUENT)))
    found = most.select("shingle", "times").toPandas().sort_values(["times", "shingle"])
    return found["shingle"].to_numpy(np.int64).view(np.uint64)


def _shown(n, threshold: Fraction):
    """How many of its first shingles a set of `n` must show to meet every linked set, and every one that isn't smaller."""
    both = threshold.numerator + threshold.denominator
    return (n - -(-threshold.numerator * n // threshold.denominator) + 1, n - -(-2 * threshold.numerator * n // both) + 1)


def _meeting_places(shingles: np.ndarray, frequent: np.ndarray, order: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of a set in the common order, those that are rare and those that are frequent."""
    n = len(shingles)
    wanted = _shown(n, threshold)[0] + int(n * SPARE)
    if not n or not len(frequent):
        return shingles[:wanted], shingles[:0]
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    often = frequent[at] == shingles
    rare = shingles[~often][:wanted]
    return rare, shingles[often][np.argsort(order[at[often]])][: wanted - len(rare)]


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingled(docs: DataFrame, frequent: Broadcast, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Per row: `doc_id, n_shingles, node` (equal for equal sets) and its `rare` and `common` meeting places.

    The first `early_rare` and `early_common` of these are early ones.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sizes, nodes, early, places = [], [], ([], []), ([], [])
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                nodes.append(_node(shingles))
                first = _shown(len(shingles), threshold)[1] + int(len(shingles) * SPARE)
                for kind, count, found in zip(places, early, _meeting_places(shingles, *frequent.value, threshold)):
                    kind.append(found.view(np.int64))
                    count.append(min(first, len(found)))
                    first -= count[-1]
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, kind)]).astype(np.int32)),
                                              pa.array(np.concatenate(kind))) for kind in places]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                   *(pa.array(count, pa.int32()) for count in early), *lists],
                                  ["doc_id", "n_shingles", "node", "early_rare", "early_common", "rare", "common"])

    return texts_of(docs, "doc_id").mapInArrow(
        summarise, "doc_id long, n_shingles long, node long, early_rare int, early_common int, rare array<long>, common array<long>")


class _Groups:
    """Which members of a region are known to be connected; the smallest stands for its group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, members: np.ndarray) -> None:
        roots = np.unique(self.root[members])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def _distances(pivot: np.ndarray, members: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the intersection and of the union of `pivot` with each member's set."""
    lengths = np.array([len(sets[m]) for m in members])
    joined = np.concatenate([sets[m] for m in members])
    at = np.minimum(np.searchsorted(pivot, joined), len(pivot) - 1)
    common = np.add.reduceat((pivot[at] == joined).astype(np.int64), np.concatenate(([0], np.cumsum(lengths)[:-1])))
    return common, lengths + len(pivot) - common


def _parts(members: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> list[np.ndarray]:
    """The members that may link, in parts without links between them.

    Linked sets meet at one of their first shingles, here in order of how many members
    have them.  What all members share comes last, so it brings no two of them together
    unless they are alike in the rest too.
    """
    lengths = np.array([len(sets[m]) for m in members])
    owner = np.repeat(np.arange(len(members)), lengths)
    _, place, times = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True, return_counts=True)
    order = np.lexsort((place, times[place], owner))
    place, at = place[order], np.arange(len(order)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    shown, first = _shown(lengths, threshold)
    met = np.flatnonzero((at < shown[owner]) & (times[place] > 1))
    met = met[np.argsort(place[met], kind="stable")]
    place, owner, early = place[met], owner[met], at[met] < first[owner[met]]
    # A set that shows a place late meets smaller ones there, for which it is early.
    size = lengths[owner]
    small, large = np.full(len(times), np.iinfo(np.int64).max), np.zeros(len(times), np.int64)
    np.minimum.at(small, place[early], size[early])
    np.maximum.at(large, place[early], size[early])
    able = early | ((size >= small[place]) & (size * threshold.numerator <= large[place] * threshold.denominator))
    place, owner = place[able], owner[able]
    if not len(place):
        return []
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    runs = np.diff(np.append(starts, len(place)))
    part, before = np.arange(len(members)), None
    while before is None or (part != before).any():
        before = part.copy()
        np.minimum.at(part, owner, np.repeat(np.minimum.reduceat(part[owner], starts), runs))
        part = np.minimum(part, part[part])
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return [members[own] for own in np.split(order, cuts) if len(own) > 1]


def connect(sets: list[np.ndarray], home: np.ndarray, visitors: np.ndarray,
            threshold: Fraction = THRESHOLD) -> np.ndarray:
    """For each set, the smallest member it is connected to by links of `home` with `home` and `visitors`.

    Links among visitors are not looked for.  No set may be empty.
    """
    groups, reach = _Groups(len(sets)), float(1 - threshold) + 1e-9
    visits = np.zeros(len(sets), bool)
    visits[visitors] = True
    regions = [(part[~visits[part]], part[visits[part]]) for part in _parts(np.union1d(home, visitors), sets, threshold)]
    while regions:
        home, visitors = regions.pop()
        everyone = np.concatenate((home, visitors))
        if not len(home) or len(np.unique(groups.root[everyone])) < 2:
            continue
        # A pivot from each of the groups found so far separates the region best.
        _, first = np.unique(groups.root[home], return_index=True)
        chosen = np.sort(first)[:_PIVOTS]
        far = np.empty((len(chosen), len(everyone)))
        for row, pivot in enumerate(home[chosen]):
            common, union = _distances(sets[pivot], everyone, sets)
            groups.join(np.append(everyone[common * threshold.denominator >= union * threshold.numerator], pivot))
            far[row] = 1 - common / union
        nearest = np.argmin(far[:, : len(home)], axis=0)
        nearest[chosen] = -1
        for row in range(len(chosen)):
            own = np.flatnonzero(nearest == row)
            if len(own):
                near = far[row] <= far[row, own].max() + reach
                near[own] = False
                near[chosen] = False
                regions.append((home[own], everyone[near]))
    return groups.root


def _joined_regions(threshold: Fraction):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by (pivot, block): each run is one region, or one block of it."""
        key, rows = None, []

        def region() -> pa.RecordBatch:
            nodes, visits, sets = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows]
            members = np.arange(len(rows))
            home, others = (members[visits], members[~visits]) if visits.any() else (members, members[:0])
            root = connect(sets, home, others, threshold)
            at = np.flatnonzero(nodes == key[0])
            tied = root == root[at[0]] if len(at) else np.ones(len(rows), bool)
            told = (root != members) | ~tied
            return pa.record_batch(
                [pa.array(nodes[told]), pa.array(nodes[root[told]]), pa.array(np.full(told.sum(), key[0])),
                 pa.array(np.full(told.sum(), key[1]), pa.int32()), pa.array(~tied[told])],
                ["a", "b", "pivot", "block", "apart"])

        for batch in text_batches(batches):
            keys = zip(*(column.to_pylist() for column in batch.columns[:4]))
            for (pivot, block, node, visits), shingles in zip(keys, shingle_sets(batch.column(4))):
                if (pivot, block) != key:
                    if len(rows) > 1:
                        yield region()
                    key, rows = (pivot, block), []
                # Another text with the same doc_id may have come along.
                if len(shingles) and _node(shingles) == node:
                    rows.append((node, visits, shingles))
        if len(rows) > 1:
            yield region()

    return join


def _regions(rows: DataFrame, rare_places: DataFrame, threshold: Fraction) -> DataFrame:
    """`(pivot, node, n)`: the regions that each set belongs to, from its meeting places.

    A frequent place may be a third of all documents', so its pivot comes from a
    partial aggregation; as there are at most `MAX_FREQUENT` of them, the pivots are
    sent to the tasks.  Rare places go through one shuffle.
    """
    def shown(of: DataFrame, kind: str) -> DataFrame:
        return of.select("node", F.col("n_shingles").alias("n"), f"early_{kind}", F.posexplode(kind).alias("at", "place")).select(
            "node", "n", "place", (F.col("at") < F.col(f"early_{kind}")).alias("early"))

    # The pivot is an early node, and `small` and `large` are the sizes of such nodes.
    about = {"pivot": F.min(F.when(F.col("early"), F.col("node"))), "small": F.min(F.when(F.col("early"), F.col("n"))),
             "large": F.max(F.when(F.col("early"), F.col("n"))), "least": F.min("node"), "last": F.max("node")}
    meets = "pivot is not null and least <> last"
    few = Window.partitionBy("place")
    rare = shown(rare_places, "rare").select("*", *[value.over(few).alias(name) for name, value in about.items()]).where(meets)
    common = shown(rows.where("size(common) > 0"), "common")
    pivots = common.groupBy("place").agg(*[value.alias(name) for name, value in about.items()]).where(meets)
    # A set that shows a place late meets smaller ones there, for which it is early.
    met = rare.unionByName(common.join(F.broadcast(pivots), "place")).where(
        F.col("early") | ((F.col("n") >= F.col("small"))
                          & (F.col("n") * threshold.numerator <= F.col("large") * threshold.denominator)))
    shared = staged(met.groupBy("node", "pivot").agg(F.first("n").alias("n"), F.count("*").alias("places")), "meetings")
    # Both of two linked sets show spare shingles, and the smaller has at least `threshold` of the larger one's
    # size, so they share this many places at least.  Of these, some pivot has no less than an even share.
    least = F.floor(F.col("n") * float(SPARE * threshold)) + 1
    total = shared.groupBy("node").agg(F.sum("places").alias("total"), F.count("*").alias("pivots"))
    kept = shared.join(total, "node").where((F.col("total") >= least) & (F.col("places") * F.col("pivots") >= least))
    own = rows.select(F.col("node").alias("pivot"), "node", F.col("n_shingles").alias("n")).join(kept.select("pivot"), "pivot", "left_semi")
    return kept.select("pivot", "node", "n").union(own).distinct()


def near_duplicates(docs: DataFrame, threshold: Fraction = THRESHOLD, region_shingles: int = 1 << 21) -> DataFrame:
    """Per row of `docs(doc_id, text)`: `doc_id, n_shingles, component_id`.

    `component_id` is the smallest doc_id reachable over links, the row's own
    included.  A null, empty or blank text has no shingles and links with
    nothing.  Equal texts always link.  Rows without a doc_id link only with equal
    texts; of several texts with one doc_id, only one is sure to link with others.
    Other columns are ignored.
    """
    often = frequent_shingles(docs)
    by_hash = np.argsort(often)
    summary = shingled(docs, docs.sparkSession.sparkContext.broadcast((often[by_hash], by_hash)), threshold)
    # The many rare places are not worth storing; they go straight into their shuffle.
    rows = staged(summary.drop("rare"), "shingled")
    able = "n_shingles > 0 and doc_id is not null"
    regions = staged(_regions(rows.where(able), summary.where(able), threshold), "regions")
    firsts = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))

    blocks = regions.groupBy("pivot").agg(
        F.ceil(F.sum("n") / region_shingles).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    members = regions.select("pivot", "node").join(blocks.select("pivot", "blocks"), "pivot")
    dealt = staged(members.join(firsts, "node").select("pivot", "node", "first", F.explode(
        F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))).alias("block")), "region-members")

    def joined(parts: DataFrame) -> DataFrame:
        texts = texts_of(docs, F.col("doc_id").alias("first"))
        # The members grow with the corpus, so they are no table to send to every task.
        full = parts.join(texts.hint("merge"), "first").select("pivot", "block", "node", "visits", "text")
        return full.repartition("pivot", "block").sortWithinPartitions("pivot", "block").mapInArrow(
            _joined_regions(threshold), "a long, b long, pivot long, block int, apart boolean")

    links = staged(joined(dealt.withColumn("visits", F.lit(False))), "links")
    edges = links.select("a", "b")
    split = staged(blocks.where("blocks > 1").select("pivot", "blocks"), "split-regions")
    if not split.isEmpty():
        apart = links.where("apart").select("pivot", F.col("a").alias("node"), "block").join(split, "pivot").join(firsts, "node")
        elsewhere = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block")
        visits = elsewhere.select("pivot", "node", "first", F.col("other").alias("block"), F.lit(True).alias("visits"))
        residents = dealt.join(visits.select("pivot", "block").distinct(), ["pivot", "block"], "left_semi")
        edges = edges.union(joined(visits.unionByName(residents.withColumn("visits", F.lit(False)))).select("a", "b"))

    found = components(edges)
    grouped = firsts.join(found, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.select("node", "component").join(smallest, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
