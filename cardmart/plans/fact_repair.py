"""Mending stored facts: transactions loaded twice, lost customers and missing calendar dates.

Faults are few beside the facts. Each repair finds the rows it concerns from
the columns it needs and joins only those back, so whole facts are written once
and need not be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.plans.gold import date_of_key
from cardmart.plans.silver import build_silver_dates
from cardmart.plans.star import Star, read_star
from cardmart.sources.tables import Warehouse, fresh_run_root


def repeated_loads(facts: DataFrame) -> DataFrame:
    """``TransactionKey`` of the facts whose transaction an earlier key already holds."""
    repeats = facts.groupBy("TransactionID").agg(F.min("TransactionKey").alias("_kept"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return facts.select("TransactionID", "TransactionKey").join(repeats, "TransactionID").filter("TransactionKey <> _kept").select("TransactionKey")


def lost_customers(facts: DataFrame, star: Star) -> DataFrame:
    """``TransactionKey`` and ``_customer`` for facts that lead to no customer, bound again through their card.

    The card's owner is taken in the version valid on the transaction's date,
    or in the first one if there was none yet or the date is unknown.
    """
    customers, cards = star["Dim_Customer"], star["Dim_Card"].select("CardKey", "CustomerID")
    lost = facts.select("TransactionKey", "CustomerKey", "CardKey", date_of_key().alias("_on")).join(
        customers.select("CustomerKey"), "CustomerKey", "left_anti")
    versions = customers.select("CustomerID", "StartDate", F.col("CustomerKey").alias("_version"))
    owned = lost.join(cards, "CardKey").join(versions, "CustomerID")
    valid = F.max(F.when(F.col("StartDate") <= F.col("_on"), F.struct("StartDate", "_version")))["_version"]
    first = -F.min(F.struct("StartDate", (-F.col("_version")).alias("_less")))["_less"]
    return owned.groupBy("TransactionKey").agg(F.coalesce(valid, first).alias("_customer"))


def repair_facts(star: Star, wh: Warehouse) -> DataFrame:
    """Write the repaired facts, the removed ones and the completed calendar; the remaining facts with what changed.

    Repairing the result again changes nothing.
    """
    facts, columns = star.facts, star.facts.columns
    wh.overwrite(repeated_loads(facts), "gold.repeated_loads")
    repeated = wh.read("gold.repeated_loads")
    wh.overwrite(facts.join(repeated, "TransactionKey", "left_semi").select(columns), "gold.Removed_Transactions")
    kept = facts.join(repeated, "TransactionKey", "left_anti")
    bound = kept.join(lost_customers(kept, star), "TransactionKey", "left").withColumn("Rebound", F.col("_customer").isNotNull())
    repaired = bound.withColumn("CustomerKey", F.coalesce("_customer", "CustomerKey"))
    wh.overwrite(repaired.select(*columns, "Rebound"), "gold.Fact_Transactions")
    written = wh.read("gold.Fact_Transactions")

    calendar = star["Dim_Date"]
    named = build_silver_dates(written.select(date_of_key().alias("TransactionDate"))).join(calendar.select("DateKey"), "DateKey", "left_anti")
    wh.overwrite(calendar.unionByName(named.to(calendar.schema)), "gold.Dim_Date")
    return written


def stored_fact_repair(spark: SparkSession, star_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mend the stored facts: one row per transaction, lost customers bound through their card, every date in the calendar."""
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "fact_repair"))
    return repair_facts(read_star(spark, star_dir), wh).select("TransactionKey", "TransactionID", "CustomerKey", "Rebound")
