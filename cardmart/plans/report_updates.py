"""Report tables that follow the star without reading its old facts again.

Each report row keeps its sums and a sketch of its customers. Both can be
added to: a load's new facts are summed by themselves, with the dimensions as
that load left them, and merged into the stored rows. What a fact counted for
when it was taken up never changes later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.plans import gold as G
from cardmart.plans.next_load import load_next, stored_silver, take_over
from cardmart.plans.reports import REPORTS, SUMS
from cardmart.plans.star import DIMENSION_OF, Star, read_star
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import fresh_run_root, path_exists

STATE = "gold.report_state"
#: The sketches' size as a power of two; their standard error is then below 1%.
SKETCH_BITS = 14
GROUPS = ["Report", "Group1", "Group2"]


def report_sums(facts: DataFrame, star: Star) -> DataFrame:
    """The rows of all reports over ``facts``: their sums, and a sketch of the customers that the facts lead to.

    Facts are first summed by report row and customer, so sketches are built
    from one row per customer.
    """
    wanted = {"CustomerID"} | {group for report in REPORTS for group in report.groups} - set(facts.columns)
    rows = facts
    for key, dimension in DIMENSION_OF.items():
        owned = [c for c in star[dimension].columns if c in wanted and not (c == "CustomerID" and key != "CustomerKey")]
        rows = rows.join(star[dimension].select(key, *owned), key, "left")
    none = F.lit(None).cast("string")
    groups = F.array(*[
        F.struct(F.lit(report.name).alias("Report"), *[
            (F.col(report.groups[i]).cast("string") if i < len(report.groups) else none).alias(f"Group{i + 1}") for i in (0, 1)])
        for report in REPORTS])
    by_customer = rows.select("CustomerID", "Amount", "IsFraud", F.explode(groups).alias("_g")).select("*", "_g.*").groupBy(
        *GROUPS, "CustomerID").agg(
        F.count(F.lit(1)).alias("Transactions"), F.sum("Amount").alias("TotalAmount"), R.fraud_count("IsFraud").alias("FraudCount"))
    return by_customer.groupBy(*GROUPS).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.hll_sketch_agg("CustomerID", SKETCH_BITS).alias("Customers"))


def merged(before: DataFrame, new: DataFrame) -> DataFrame:
    """Stored report rows with those of new facts added to them."""
    both = before.unionByName(new.withColumn("NewTransactions", F.col("Transactions")))
    return both.groupBy(*GROUPS).agg(
        F.sum("Transactions").alias("Transactions"), F.sum("TotalAmount").cast("decimal(28,2)").alias("TotalAmount"),
        F.sum("FraudCount").alias("FraudCount"), F.sum("NewTransactions").alias("NewTransactions"),
        F.hll_union_agg("Customers").alias("Customers"))


def start_reports(store: G.StarStore) -> None:
    """Store the report rows of everything loaded so far, as the state after the last commit."""
    rows = report_sums(store.star().facts, store.star()).withColumn("NewTransactions", F.lit(0).cast("long"))
    typed = rows.withColumn("TotalAmount", F.col("TotalAmount").cast("decimal(28,2)"))
    store.wh.publish_snapshot(typed.coalesce(1), STATE, store.last_commit().batch)


def update_reports(store: G.StarStore, since: int) -> DataFrame:
    """The report rows after the last commit, from those after commit ``since`` and the facts loaded in between.

    A state that is already stored is returned as it is.
    """
    commit = store.last_commit()
    if not path_exists(store.spark, f"{store.wh.snapshot_location(STATE, commit.batch)}/_SUCCESS"):
        new = store.facts(commit, keep_batch=True).filter(F.col("Batch") > since).drop("Batch")
        state = merged(store.wh.read_snapshot(STATE, since), report_sums(new, store.star()))
        store.wh.publish_snapshot(state.coalesce(1), STATE, commit.batch)
    return store.wh.read_snapshot(STATE, commit.batch)


def report_tables_update(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Store the reports of the stored star, load the newest feeds into it, and bring the reports up to date."""
    store = G.StarStore(spark, warehouse or fresh_run_root(spark, "report_updates"))
    take_over(store, read_star(spark, folder))
    start_reports(store)
    since = store.last_commit().batch
    load_next(store, stored_silver(Feeds(spark, folder), as_of, store.wh), as_of)
    return update_reports(store, since).select(
        *GROUPS, "Transactions", "TotalAmount", "FraudCount", "NewTransactions",
        F.hll_sketch_estimate("Customers").cast("double").alias("Customers"))
