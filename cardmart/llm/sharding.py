"""Sharding by a k-d tree over document metadata.

The tree starts with all documents and the number of shards. Each node that
still stands for several shards is split in two along the dimension in which
its documents differ most, at the weighted median (or at a third and the like,
when its shards don't halve evenly), so that every leaf gets its share of the
bytes. Documents of one shard are therefore alike in source, language and
length.

Equal texts share a shard. They may come from several sources, so all take the
metadata of the one with the least id. Only a text whose copies fill more than
a hundredth of a shard is spread by a hash of the ids, as it would unbalance the shards.

Medians are found by summing bytes per value over the executors; a tree node
costs a few rows on the driver, whatever the number of documents. Documents
tied at the median are split by hashes of their text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, small, stored

#: Values a tie is split into.
PARTS = 1 << 12


def measured(docs: DataFrame) -> DataFrame:
    """One row per document with its bytes, the tree's dimensions (0 to 1) and the keys that split ties."""
    text = F.coalesce("text", F.lit(""))

    def spread(label: Column) -> Column:
        return F.pmod(F.xxhash64(label), F.lit(997)) / 997

    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        spread(F.col("source")).alias("source"),
        spread(F.col("lang")).alias("lang"),
        (F.round(F.log2(F.octet_length(text) + 8.0) * 4) / 128).alias("length"),
        F.pmod(F.xxhash64(text), F.lit(PARTS)).cast("double").alias("text_part"),
        F.pmod(F.xxhash64(F.lit(1), text), F.lit(PARTS)).cast("double").alias("row_part"),
    )


def with_equal_texts_alike(rows: DataFrame, shards: int, most: float = 0.01) -> DataFrame:
    """``rows`` of :func:`measured` in which copies of a text can't be told apart, so that the tree keeps them together.

    Copies that fill more than ``most`` of a shard keep a hash of their own and may part.
    """
    text = ["text_hash", "text_crc32"]
    per_text = rows.groupBy(*text).agg(
        F.count(F.lit(1)).alias("_copies"), F.sum("size").alias("_bytes"), F.min(F.struct("doc_id", "source", "lang")).alias("_first"))
    copied = stored(per_text.filter(F.col("_copies") > 1), "copied-texts")
    limit = most * (rows.agg(F.sum("size")).first()[0] or 0) / shards
    own_part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)).cast("double")
    return rows.join(small(copied), text, "left").withColumns({
        "source": F.when(F.col("_copies").isNull(), F.col("source")).otherwise(F.col("_first.source")),
        "lang": F.when(F.col("_copies").isNull(), F.col("lang")).otherwise(F.col("_first.lang")),
        "row_part": F.when(F.col("_bytes") > limit, own_part).otherwise(F.col("row_part")),
    }).select(*rows.columns)


def _survey(rows: DataFrame, dimensions: list[str]) -> dict[int, tuple[int, str]]:
    """For each node its bytes and its dimension of largest weighted variance."""
    mean = {d: F.sum(F.col(d) * F.col("size")) / F.sum("size") for d in dimensions}
    square = {d: F.sum(F.col(d) * F.col(d) * F.col("size")) / F.sum("size") for d in dimensions}
    found = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *[(square[d] - mean[d] * mean[d]).alias(d) for d in dimensions])
    return {r["node"]: (r["bytes"], max(dimensions, key=lambda d: r[d])) for r in found.collect()}


def _by_node(values: dict[int, object]) -> Column:
    """The value of the row's node, as an expression."""
    return reduce(lambda chain, kv: chain.when(F.col("node") == kv[0], kv[1]), list(values.items())[1:],
                  F.when(F.col("node") == next(iter(values)), next(iter(values.values()))))


def _cut(rows: DataFrame, value: Column, want: dict[int, float]) -> dict[int, tuple[float, float]]:
    """For each node, the value at which its summed bytes pass ``want``, and the bytes still wanted from that value."""
    order = Window.partitionBy("node").orderBy("value")
    sums = rows.groupBy("node", value.alias("value")).agg(F.sum("size").alias("bytes"))
    passed = sums.select("node", "value", "bytes", F.sum("bytes").over(order).alias("until")).withColumn(
        "want", _by_node({n: F.lit(float(w)) for n, w in want.items()}))
    first = passed.filter(F.col("until") >= F.col("want")).groupBy("node").agg(
        F.min_by(F.struct("value", (F.col("want") - F.col("until") + F.col("bytes")).alias("rest")), "value").alias("at"))
    return {r["node"]: (r["at"]["value"], r["at"]["rest"]) for r in first.collect()}


def kd_shards(rows: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang", "length")) -> DataFrame:
    """``rows`` of :func:`measured` with their ``shard`` from 0 to ``shards`` - 1; bytes per shard are near equal.

    The number of shards, not of documents, bounds what reaches the driver.
    Rows that are equal in everything share a shard.
    """
    nodes = {0: shards}  # first shard of the node -> its number of shards
    placed = rows.withColumn("node", F.lit(0))
    while any(n > 1 for n in nodes.values()):
        open_rows = placed.filter(F.col("node").isin([node for node, n in nodes.items() if n > 1]))
        survey = _survey(open_rows, list(dimensions))
        if not survey:
            break
        want = {node: size * (nodes[node] // 2) / nodes[node] for node, (size, _) in survey.items()}
        keys = [_by_node({node: F.col(widest) for node, (_, widest) in survey.items()}), F.col("text_part"), F.col("row_part")]
        left, tied, ties = F.lit(False), F.lit(True), open_rows
        for key in keys:
            at = _cut(ties, key, want)
            value = _by_node({node: F.lit(v) for node, (v, _) in at.items()})
            left, tied = left | (tied & (key < value)), tied & (key == value)
            want = {node: rest for node, (_, rest) in at.items()}
            ties = open_rows.filter(tied)
        right = _by_node({node: F.lit(node + nodes[node] // 2) for node in survey})
        # Written at each level, as expressions over expressions would double with each.
        placed = stored(placed.withColumn("node", F.when(left | tied, F.col("node")).otherwise(F.coalesce(right, "node"))), "shard-level")
        nodes = {first: n for node, size in nodes.items() for first, n in
                 (((node, size // 2), (node + size // 2, size - size // 2)) if node in survey else ((node, size if size == 1 else 1),))}
    return placed.withColumnRenamed("node", "shard")


def with_slots(rows: DataFrame, shard: str = "shard", block: int = 100_000) -> DataFrame:
    """``rows`` with ``slot``, their gapless number from 0 in their shard.

    A shard is numbered in parts of about ``block`` rows, each from where the
    parts before it end, so no task sorts a whole shard.
    """
    largest = rows.groupBy(shard).count().agg(F.max("count")).first()[0] or 0
    parts = 1 + largest // block
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_part").count().select(
        shard, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy("doc_id", "text_crc32")
    return rows.withColumn("_place", F.row_number().over(within) - 1).join(F.broadcast(starts) if parts < 1000 else starts, [shard, "_part"]).withColumn(
        "slot", (F.col("_start") + F.col("_place")).cast("long"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its place there; null text has no bytes."""
    rows = stored(measured(read_table(spark, folder, "documents")), "text-metadata")
    rows = stored(with_equal_texts_alike(rows, shards), "shard-metadata")
    return with_slots(kd_shards(rows, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
