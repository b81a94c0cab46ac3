"""Shards along a Hilbert curve through several metadata dimensions.

Documents near each other on the curve are alike in every dimension at once, so a
run of the curve, cut into a file, has a narrow range in each of them and queries on
any of them skip most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import staged

SHARDS = 40
BITS = 5
# What a document takes besides its text.
ROW_BYTES = 16


def hilbert_index(axes: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates are `bits`-bit integers.

    Works down from the highest bit, rotating and reflecting the lower bits of the
    first axis with each other one, then turns the result into a Gray code and
    interleaves its bits.
    """
    n = len(axes)
    steps = F.array(*[F.struct(F.lit(1 << level).alias("bit"), F.lit(axis).alias("axis"))
                      for level in range(bits - 1, 0, -1) for axis in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low = step["bit"] - 1
        own = F.get(x, step["axis"])
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        flip = own.bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, i: v.bitwiseXOR(
            F.when(flip, F.when(i == 0, low).otherwise(0))
            .otherwise(F.when((i == 0) | (i == step["axis"]), swap).otherwise(0))))

    def gray(x: Column) -> Column:
        prefix = lambda i: F.aggregate(F.slice(x, 1, i + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v))
        return F.transform(x, lambda v, i: prefix(i))

    def settle(x: Column) -> Column:
        levels = F.array(*[F.lit(1 << level) for level in range(bits - 1, 0, -1)])
        tail = F.aggregate(levels, F.lit(0), lambda a, b: a.bitwiseXOR(
            F.when(F.get(x, F.lit(n - 1)).bitwiseAND(b) != 0, b - 1).otherwise(0)))
        return F.transform(x, lambda v: v.bitwiseXOR(tail))

    turned = F.aggregate(steps, F.array(*[axis.cast("int") for axis in axes]), turn)
    # One-element arrays keep Spark from repeating an expression for each of its uses.
    coded = F.transform(F.transform(F.array(turned), gray), settle)
    places = [(level, axis) for level in range(bits - 1, -1, -1) for axis in range(n)]
    join = lambda x: reduce(lambda a, b: a.bitwiseOR(b), [
        F.shiftleft(F.shiftright(F.get(x, F.lit(axis)), level).bitwiseAND(F.lit(1)).cast("long"), n * bits - 1 - k)
        for k, (level, axis) in enumerate(places)])
    return F.get(F.transform(coded, join), F.lit(0))


def _text_number(value: Column, shared: int) -> Column:
    """A number in the order of texts, from the seven bytes after their first `shared` characters."""
    part = F.substring(F.hex(F.substring(value, shared + 1, 7).cast("binary")), 1, 14)
    return F.conv(F.rpad(part, 14, "0"), 16, 10).cast("long")


def _quantised(df: DataFrame, numbers: dict[str, Column], bits: int) -> DataFrame:
    """`df` with each number replaced by which of `2 ** bits` ranges of equal row counts it is in."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(number, shares, 1000).alias(name) for name, number in numbers.items()]).first()
    place = lambda name, number: reduce(lambda a, b: a + b, [(number > cut).cast("int") for cut in cuts[name]]) if cuts[name] else F.lit(0)
    return df.withColumns({name: F.coalesce(place(name, number), F.lit(0)) for name, number in numbers.items()})


def hilbert_shards(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Every row of `docs(doc_id, text, lang, source)` with its shard and its place there.

    Returns `doc_id, size, text_crc32, curve, shard, slot`.  The dimensions are
    language, source and size.  Row counts of any two shards differ by one at most;
    slots count from 0 without a gap.  Equal texts take the language and source of
    one of them, so they lie next to each other on the curve.  A null text has no
    bytes and counts as equal to an empty one; null languages and sources count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    thin = staged(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source")), "document-metadata")
    groups = thin.groupBy("text_key").agg(F.min(F.struct("source", "lang")).alias("of"), F.count("*").alias("copies"))
    shared = thin.agg(F.count("*"), F.min("source"), F.max("source"), F.min("lang"), F.max("lang")).first()
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a or "", b or "")) if x != y), min(len(a or ""), len(b or "")))
    alike = groups.where("copies > 1").select("text_key", "of")
    placed = thin.join(alike, "text_key", "left").withColumns({
        "source": F.coalesce("of.source", "source"), "lang": F.coalesce("of.lang", "lang")})
    cells = _quantised(placed, {
        "at_lang": _text_number(F.col("lang"), common(shared[3], shared[4])),
        "at_source": _text_number(F.col("source"), common(shared[1], shared[2])), "at_size": F.col("size")}, bits)
    curve = cells.select("doc_id", "size", "text_crc32", "text_key", hilbert_index(
        [F.col("at_lang"), F.col("at_source"), F.col("at_size")], bits).alias("curve"))

    order = ["curve", "text_key", "doc_id"]
    ranged = curve.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above 33 bits of row numbers.
    lined = staged(ranged.withColumn("line", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("line", 33)
    counts = sorted(lined.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for number, rows in counts:
        before.append((number, total))
        total += rows
    starts = docs.sparkSession.createDataFrame(before, "part long, before long")
    rank = F.col("before") + F.col("line").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = lined.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", rank)
    shard = F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)")
    return ranked.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "curve", "shard",
        (F.col("rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the rows of `docs`, whose doc_ids must be unique, as one folder per shard in curve order."""
    places = hilbert_shards(docs, shards).select("doc_id", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    rows = docs.join(places, "doc_id").repartitionByRange(shards, "_shard", "_slot").sortWithinPartitions("_shard", "_slot")
    rows.drop("_slot").withColumnRenamed("_shard", "shard").write.partitionBy("shard").parquet(path)


def hilbert_shards_job(spark, data_dir: str) -> DataFrame:
    """The `documents` table in 40 shards with equal row counts, for file pruning on its metadata."""
    placed = hilbert_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
