"""Binding facts to members that arrived after them.

A fact whose customer, card or merchant is unknown loads with a null key and
keeps the member's natural key in ``Awaits``, so nothing has to be looked up in
the feeds again. Once the member is there, the fact is bound to its earliest
version. Only the fact partitions that hold such facts are written anew; one
log row puts the new partitions in the place of the old.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.plans import gold as G
from cardmart.plans.star import FACTS
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import fresh_run_root

BINDINGS = "Late_Bindings"


def late_bindings(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row for each null key of ``facts`` (with ``Batch``) whose member the dimensions hold by now."""
    awaited = F.array(*[F.struct(F.lit(table).alias("Dimension"), F.col(f"Awaits.{spec.natural_key}").alias("MemberID"))
                        for table, spec in G.DIMENSIONS.items()])
    waiting = facts.filter("Awaits IS NOT NULL").select("TransactionKey", "TransactionID", "LoadedOn", "Batch", F.explode(awaited).alias("_a"))
    earliest = reduce(DataFrame.unionByName, [
        dims[table].groupBy(F.col(spec.natural_key).alias("MemberID")).agg(
            F.min(F.struct("StartDate", F.col(spec.surrogate_key).alias("MemberKey"))).alias("_v")).withColumn("Dimension", F.lit(table))
        for table, spec in G.DIMENSIONS.items()])
    return waiting.select("*", "_a.*").join(earliest, ["Dimension", "MemberID"]).select(
        "TransactionKey", "TransactionID", "Batch", "Dimension", "LoadedOn", F.col("_v.StartDate").alias("VersionStart"), "_v.MemberKey")


def with_bindings(facts: DataFrame, bindings: DataFrame) -> DataFrame:
    """``facts`` with the keys that ``bindings`` add; existing keys and all other values stay.

    Only facts that await a member are joined; the others, mostly nearly all, pass without a shuffle.
    """
    keys = bindings.groupBy("TransactionKey").agg(*[
        F.max(F.when(F.col("Dimension") == table, F.col("MemberKey"))).alias(f"_{table}") for table in G.DIMENSIONS])
    bound = facts.filter("Awaits IS NOT NULL").join(keys, "TransactionKey", "left").withColumns(
        {spec.surrogate_key: F.coalesce(spec.surrogate_key, f"_{table}") for table, spec in G.DIMENSIONS.items()})
    unknown = [F.col(spec.surrogate_key).isNull() for spec in G.DIMENSIONS.values()]
    still = F.struct(*[F.when(null, F.col(f"Awaits.{spec.natural_key}")).alias(spec.natural_key)
                       for null, spec in zip(unknown, G.DIMENSIONS.values(), strict=True)])
    bound = bound.withColumn("Awaits", F.when(reduce(Column.__or__, unknown), still)).select(*facts.columns)
    return facts.filter("Awaits IS NULL").unionByName(bound)


def bind_late_members(store: G.StarStore) -> DataFrame:
    """Fill the null keys of loaded facts whose members have arrived since; returns the bindings added.

    A stop before the log row leaves the facts as they were, and the next run starts over.
    """
    commit, name = store.last_commit(), store.name(FACTS)
    facts = store.facts(commit, keep_batch=True)
    dims = {table: store.dimension(table, commit) for table in G.DIMENSIONS}
    store.wh.write_batch(late_bindings(facts, dims), store.name(BINDINGS), commit.batch + 1)
    bindings = store.wh.read_batch(store.name(BINDINGS), commit.batch + 1)
    touched = sorted(r["Batch"] for r in bindings.select("Batch").distinct().collect())
    if touched:
        # Each touched batch is written under a new number.
        number = F.element_at(F.create_map(*[F.lit(n) for i, old in enumerate(touched, 1) for n in (old, commit.batch + i)]), F.col("Batch"))
        store.wh.rewrite_batches(with_bindings(facts.filter(F.col("Batch").isin(touched)), bindings).withColumn("Batch", number), name)
        store.commit(commit.batch + len(touched), commit.through_day, commit.snapshot, touched)
    return bindings


def late_dimension_rebind(
    spark: SparkSession, feed_dir: str, days_per_batch: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Replay the exports, then bind the facts that loaded before their customer, card or merchant was known."""
    store = G.StarStore(spark, warehouse or fresh_run_root(spark, "late_members"))
    G.replay_exports(spark, Feeds(spark, feed_dir), store, days_per_batch)
    return bind_late_members(store).select("TransactionID", "Dimension", "LoadedOn", "VersionStart")
