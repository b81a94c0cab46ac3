"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each source's documents form a tree with `FAN_OUT` children a node, and the sources'
roots form one more tree above them.  Digests are SHA-256 over the children's digests
as hexadecimal text.

Trees are cut into superblocks: runs of consecutive nodes that a fixed number of levels
reduces to one.  So a busy source is spread over many tasks of equal size.

1. *Up*: every superblock is reduced to its top node.  The top nodes are the next
   forest, until each tree is a single node.
2. *Down*: the nodes outside of a superblock that its members' proofs need are the same
   for all of them.  They are cogrouped with the superblock's members, and one task
   reduces the superblock again, completes the proofs and folds them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.tables import staged
from sensorium.plans.storage import bounded_broadcast

FAN_OUT = 16
LEVELS = 3

PROOF = "root string, subroot string, left array<string>, right array<string>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document's `doc_id, source, lang, n_chars` and the column `text`.

    Each value is written with its length in bytes, so no two documents share a digest
    by shifting text from one column to the next; null is `-`.
    """
    values = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars", text)]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def reduced(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a superblock and the levels above them, up to one node; `size` is that of the whole tree.

    A tree that fits in a superblock ends at its root.  In a larger one, all
    superblocks have the same `levels`, even the last one with fewer nodes.
    """
    found = [nodes]
    while len(found[-1]) > 1 if size <= FAN_OUT**levels else len(found) <= levels:
        below = found[-1]
        found.append([digest(*below[at : at + FAN_OUT]) for at in range(0, len(below), FAN_OUT)])
    return found


def siblings(tree: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """Digests left and right of the path from node `at` of the lowest level to the top, one text a level."""
    left, right = [], []
    for level in tree[:-1]:
        start = at - at % FAN_OUT
        left.append("".join(level[start:at]))
        right.append("".join(level[at + 1 : start + FAN_OUT]))
        at //= FAN_OUT
    return left, right


def folded(node: str, left: list[str], right: list[str]) -> str:
    """The root that `node` leads to."""
    for before, after in zip(left, right):
        node = digest(before, node, after)
    return node


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes(tree, ...)` with `place`, from 0 by `order` inside the tree, and `size`, the tree's number of nodes.

    Rows are sorted over all tasks and saved, so their numbers hold.  Only the counts
    of each task and tree are added up.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    held = staged(ranged.withColumn("at", F.monotonically_increasing_id()), "sorted-nodes").withColumn("task", F.shiftright("at", 33))
    counts = held.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    starts = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return held.join(bounded_broadcast(starts), ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _with_block(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT**levels).cast("long"))


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """`nodes(tree, place, size, node)` and the forests of top nodes above them, up to one node for each tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        node = reduced(block["node"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "size": -(-size // FAN_OUT**levels), "node": node})

    forests = [nodes]
    while True:
        above = _with_block(forests[-1].select("tree", "place", "size", "node"), levels).groupBy("tree", "block").applyInPandas(
            top, "tree string, place long, size long, node string")
        forests.append(staged(above, "top-nodes"))
        if not forests[-1].where("size > 1").limit(1).count():
            return forests


def _members(block: pd.DataFrame, outer: pd.DataFrame, levels: int):
    """Each member of a superblock with its siblings up to the root, given those of the superblock's top node."""
    block = block.sort_values("place").reset_index(drop=True)
    tree = reduced(block["node"].tolist(), int(block["size"].iloc[0]), levels)
    above = outer.iloc[0]
    for at, row in enumerate(block.itertuples(index=False)):
        left, right = siblings(tree, at)
        yield row, above, [*left, *above["left"]], [*right, *above["right"]]


def _descend(forests: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """Proofs `(tree, place, root, subroot, left, right)` of the lowest of `forests`' top nodes, given those of the highest."""
    def extended(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = [(row.tree, row.place, above["root"], above["subroot"], left, right) for row, above, left, right in _members(block, outer, levels)]
        return pd.DataFrame(rows, columns=["tree", "place", "root", "subroot", "left", "right"])

    for nodes in reversed(forests[1:-1]):
        proofs = _cogrouped(nodes, proofs, levels).applyInPandas(extended, f"tree string, place long, {PROOF}")
    return proofs


def _cogrouped(nodes: DataFrame, proofs: DataFrame, levels: int):
    return _with_block(nodes, levels).groupBy("tree", "block").cogroup(proofs.groupBy("tree", "place"))


def manifest(docs: DataFrame, received: str = "text", levels: int = LEVELS) -> DataFrame:
    """Digests and proof of every row of `docs(doc_id, source, lang, n_chars, text)`, and whether its received text passes.

    Returns `doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`.  A
    source's documents go by doc_id, then by digest where rows repeat one; the null
    source comes first.  `received` names the column with the text as a reader has it;
    `folded_root` is what that text and the manifest's proof lead to, and the document
    is verified if that is the root.  An empty table has an empty manifest.  A superblock
    has at most `FAN_OUT` to the power of `levels` nodes.
    """
    given = leaf_digest(received)
    # A mark before each source's name sets the null source apart and sorts it first.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    leaves = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest().alias("node"),
                                given.alias("given")), "leaves")
    # As text, a null doc_id does not turn its neighbours into floating-point numbers.
    leaves = staged(numbered(leaves, "doc_id", "node").withColumn("doc_id", F.col("doc_id").cast("string")), "numbered-leaves")
    sources = _climb(leaves, levels)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    subroots = staged(numbered(subroots, "source"), "numbered-subroots")
    dataset = _climb(subroots, levels)
    none = F.array().cast("array<string>")
    root = dataset[-1].select("tree", "place", F.col("node").alias("root"), F.lit(None).cast("string").alias("subroot"),
                              none.alias("left"), none.alias("right"))

    def source_proofs(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = [(row.source, 0, above["root"], row.node, left, right) for row, above, left, right in _members(block, outer, levels)]
        return pd.DataFrame(rows, columns=["tree", "place", "root", "subroot", "left", "right"])

    proofs = _cogrouped(subroots, _descend(dataset, root, levels), levels).applyInPandas(source_proofs, f"tree string, place long, {PROOF}")

    def verified(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for row, above, left, right in _members(block, outer, levels):
            found = folded(row.given, left, right)
            proof = digest(*[part for level in zip(left, right) for part in level])
            rows.append((row.doc_id, row.node, above["subroot"], above["root"], proof, found, found == above["root"]))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    found = _cogrouped(leaves, _descend(sources, proofs, levels), levels).applyInPandas(
        verified, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
