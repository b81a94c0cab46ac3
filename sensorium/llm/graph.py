"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `edges(a, b)`; component is its smallest node.

    Alternates two steps until no edge changes: each node ties its larger
    neighbours to its smallest one, then each node ties its smaller neighbours
    and itself to the smallest.  Components become stars in a number of rounds
    that grows with the logarithm of their size.
    """
    def smaller_first(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def tied(pairs: DataFrame, keep: str) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))

    now = staged(smaller_first(edges), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        far = smaller_first(tied(both, "b > a"))
        near = tied(far, "true").union(far.groupBy("a").agg(F.min("b").alias("b")))
        now = staged(smaller_first(near), "edges")
    return now.groupBy("a").agg(F.min("b").alias("b")).union(
        now.select(F.col("b").alias("a"), F.col("b").alias("b")).distinct()
    ).toDF("node", "component")
