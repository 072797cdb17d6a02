"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to reach the
targets with at most a few copies of each document, entropy balancing takes the
document rates that stay closest to using each document once. They are
exponentials of a document's words times a multiplier of its source, up to the
most copies allowed: sources in excess give up their longest documents first,
scarce ones repeat theirs. Newton's method finds the multipliers on the convex
dual problem. The rates are then rounded to whole copies. Rounding leaves a
source a little off its target, which is mended by giving a copy to, or taking
one from, the largest documents that still fit into the difference. What then
remains is counted as words of one document per block of a source;
:func:`repeated`, which hands on texts, takes whole copies only.

Everything is built from Spark SQL functions. The texts are read once, for
their number of words; all later steps use the stored numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, small, stored

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: float = 3.0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words the mix wants of each.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the words of all. A target stops at ``most`` times its source's size; what
    lies above is shared again among the others by weight. That makes a
    source's target the lesser of that limit and its weight times one common
    level, so sorting by limit per weight finds the level without repetition.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    limit = most * F.col("source_size")
    weighed = sources.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("_weight"), limit.alias("_limit"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").cast("binary"))
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("_level", left / F.sum("_weight").over(rest)).withColumn("_rank", F.row_number().over(by_limit))
    # The level is that of the first source whose limit it doesn't pass.
    holds = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit") * (1 + 1e-12), F.struct("_rank", "_level"))
    level = F.min(holds).over(Window.partitionBy())["_level"]
    return levels.select("source", "source_size", F.least("_limit", F.col("_weight") * level).alias("target"))


def rate(size: Column, multiplier: Column, most: float) -> Column:
    """Copies of a document of ``size`` words, before rounding."""
    return F.least(F.lit(float(most)), F.exp(size * multiplier))


def multipliers(counts: DataFrame, wanted: DataFrame, most: float = 3.0, error: float = 1e-9) -> DataFrame:
    """``source`` and the ``multiplier`` that brings its words to ``target``, for the sources of ``wanted`` with words.

    ``counts`` holds the number of documents (``rows``) by ``source`` and
    ``size``, all that the sums over documents need. Each step sums them anew
    for all sources at once, until every source is within ``error`` of its
    target. The shortest and the longest document bound a multiplier on both
    sides; a step that leaves its bounds halves them instead.
    """
    size, multiplier, low, high = (F.col(c) for c in ("size", "multiplier", "low", "high"))
    words = F.col("rows") * size
    lengths = counts.filter("size > 0").groupBy(F.col("source").alias("_of")).agg(
        F.min("size").alias("least"), F.max("size").alias("greatest"), (F.sum(words * size.cast("double")) / F.sum(words)).alias("mean"))
    change = F.ln(F.col("target") / F.col("source_size"))
    ends = [change / F.col("least"), change / F.col("greatest")]
    # Capped rates need more than the change of the total: at this multiplier even the shortest document has all its copies.
    top = F.when(change > 0, F.lit(math.log(most)) / F.col("least")).otherwise(F.greatest(*ends))
    at_limit = F.col("target") >= most * F.col("source_size") * (1 - error)
    state = wanted.join(lengths, F.col("source").eqNullSafe(F.col("_of"))).select(
        "source", "target", F.least(*ends).alias("low"), top.alias("high"),
        F.when(at_limit, top).otherwise(change / F.col("mean")).alias("multiplier"), (at_limit | (change == 0)).alias("done"))
    state = stored(state.coalesce(1), "mix-multipliers")
    while not state.filter("NOT done").isEmpty():
        copies = rate(size, multiplier, most)
        sums = counts.join(state.select(F.col("source").alias("_of"), "multiplier"), F.col("source").eqNullSafe(F.col("_of"))).groupBy("_of").agg(
            F.sum(words * copies).alias("present"), F.sum(F.when(copies < most, words * size * copies)).alias("slope"))
        missing = F.ln(F.col("target") / F.col("present"))
        moved = state.join(sums, F.col("source").eqNullSafe(F.col("_of"))).select(
            "source", "target", F.when(missing > 0, multiplier).otherwise(low).alias("low"),
            F.when(missing < 0, multiplier).otherwise(high).alias("high"), multiplier,
            (multiplier + missing * F.try_divide("present", "slope")).alias("next"), (F.abs(missing) <= error).alias("near"))
        halved = F.signum(low) * F.sqrt(low * high)
        done = F.col("near") | (high - low <= 1e-14 * F.abs(low))
        state = stored(moved.select(
            "source", "target", "low", "high",
            F.when(done, multiplier).when((F.col("next") > low) & (F.col("next") < high), F.col("next")).otherwise(halved).alias("multiplier"),
            done.alias("done")).coalesce(1), "mix-multipliers")
    return state.select("source", "multiplier")


def mixed(sizes: DataFrame, most: int = 3, block: int = 5_000) -> DataFrame:
    """``sizes`` (``doc_id``, ``source``, ``size`` in words) with ``source_size``, ``target``, ``copies`` and ``taken``.

    ``taken`` counts the words that the mix takes, at most ``most`` times a
    document's size. It is ``copies`` times the size, but for one document per
    block of about ``block`` rows of a source, whose last copy is cut. A
    source of no words takes none. Null sources are one source. Reruns over
    the same rows agree.
    """
    counts = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")), "document-counts")
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("_rows"))
    sources = stored(sources.coalesce(1), "source-sizes")
    wanted = stored(targets(sources, float(most)), "source-targets")
    found = multipliers(counts, wanted.filter("source_size > 0"), float(most)).withColumnRenamed("source", "_source")
    parts = sources.select(F.col("source").alias("_of"), (1 + F.floor(F.col("_rows") / block)).alias("_parts"))
    balanced = wanted.join(parts, F.col("source").eqNullSafe(F.col("_of"))).join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
    balanced = stored(balanced.select(
        F.col("source").alias("_source"), "source_size", "target", "_parts", F.coalesce("multiplier", F.lit(0.0)).alias("_multiplier")), "source-rates")
    rows = sizes.join(small(balanced), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("rate", rate(F.col("size"), F.col("_multiplier"), float(most)))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "size"), F.col("_parts")))

    block_of = Window.partitionBy("source", "_part")
    largest_first = block_of.orderBy(F.col("size").desc(), F.xxhash64("doc_id"), "doc_id")
    so_far = largest_first.rowsBetween(Window.unboundedPreceding, 0)
    copies, size = F.col("copies"), F.col("size")
    missing = F.sum(size * (F.col("rate") - copies)).over(block_of)
    # Neighbours in size share the rounding, so the error is below one large document.
    rows = rows.withColumn("_through", F.sum("rate").over(so_far)).withColumn(
        "copies", F.least(F.lit(most), F.floor(F.col("_through") + 0.5) - F.floor(F.col("_through") - F.col("rate") + 0.5)).cast("int"))
    gap = F.col("_missing")
    can = (size > 0) & F.when(gap > 0, copies < most).otherwise(copies > 0)
    for _ in range(3):
        rows = rows.withColumn("_missing", missing)
        fits = F.when(can & (size <= F.abs(gap)), size)
        rows = rows.withColumn("_fits", fits).withColumn("_sum", F.sum("_fits").over(so_far))
        rows = rows.withColumn("copies", copies + F.when(
            F.col("_fits").isNotNull() & (F.col("_sum") <= F.abs(gap)), F.signum(gap).cast("int")).otherwise(0))
    rows = rows.withColumn("_missing", missing).withColumn("_can", (can & (size >= F.abs(gap))).cast("int"))
    cut = (F.col("_can") == 1) & (F.sum("_can").over(so_far) == 1)
    return rows.withColumn("taken", (copies * size + F.when(cut, F.round(gap)).otherwise(0)).cast("long")).select(
        *sizes.columns, "source_size", "target", "copies", "taken")


def repeated(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the whole ``copies`` of :func:`mixed`, each with its text as it is.

    No text is cut, so a block of a source may miss its share of the target by
    less than one document. Texts without words are left out. Equal rows are
    taken equally often.
    """
    known = docs.withColumn("_row", F.xxhash64("doc_id", "text", "source"))
    plan = mixed(stored(known.select("_row", F.col("_row").alias("doc_id"), "source", n_words(F.col("text")).alias("size")), "document-sizes"))
    plan = stored(plan.filter("copies > 0 AND size > 0").groupBy("_row").agg(F.max("copies").alias("_copies")), "mix")
    rows = known.join(small(plan), "_row")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    return mixed(sizes).select("doc_id", "size", "source_size", "target", "taken", "copies")
