"""The training table for fraud models: labels, and features known before each transaction's day.

A feature that looked at the transaction's own day, or at a report made later,
would leak the answer into training. All features are therefore sums over
earlier days. Transactions are first counted by card and day, and frauds by
merchant and day, so that windows run over a card's or a merchant's days and
never over the transactions of a busy one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.plans.analytics import latest_dispute_outcomes
from cardmart.plans.silver import Silver
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import Warehouse, fresh_run_root

TRAINING = "gold.fraud_training"
TRAINING_INPUT = "gold.fraud_training_transactions"

# The table as plain subqueries, one transaction at a time.
FRAUD_TRAINING_SQL = """
SELECT t.TransactionID,
       (SELECT CASE upper(trim(arg_max(struct_pack(o := d.Outcome), struct_pack(a := d.ReportedAt, b := d.ReportID)).o))
               WHEN 'CONFIRMED_FRAUD' THEN true WHEN 'NOT_FRAUD' THEN false END
        FROM disputes d WHERE d.TransactionID = t.TransactionID) AS Label,
       (SELECT count(*) FROM silver_transactions c WHERE c.CardID = t.CardID
        AND c.TransactionDate >= t.TransactionDate - 30 AND c.TransactionDate < t.TransactionDate) AS CardCount30,
       (SELECT CAST(coalesce(sum(c.Amount), 0) AS DECIMAL(28, 2)) FROM silver_transactions c WHERE c.CardID = t.CardID
        AND c.TransactionDate >= t.TransactionDate - 30 AND c.TransactionDate < t.TransactionDate) AS CardAmount30,
       (SELECT CAST(t.TransactionDate - max(c.TransactionDate) AS INTEGER) FROM silver_transactions c
        WHERE c.CardID = t.CardID AND c.TransactionDate < t.TransactionDate) AS DaysSinceCard,
       (SELECT count(DISTINCT m.TransactionID) FROM silver_transactions m JOIN disputes d ON d.TransactionID = m.TransactionID
        WHERE m.MerchantID = t.MerchantID AND m.TransactionDate < t.TransactionDate
        AND upper(trim(d.Outcome)) = 'CONFIRMED_FRAUD' AND CAST(d.ReportedAt AS DATE) < t.TransactionDate) AS MerchantFrauds
FROM silver_transactions t
"""


def card_features(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per card and day of use: what the card did in the ``days`` before, and the days since its last use."""
    daily = transactions.groupBy("CardID", "TransactionDate").agg(F.count(F.lit(1)).alias("_count"), F.sum("Amount").alias("_amount"))
    in_order = Window.partitionBy("CardID").orderBy(F.unix_date("TransactionDate"))
    recent = in_order.rangeBetween(-days, -1)
    return daily.select(
        "CardID", "TransactionDate",
        F.coalesce(F.sum("_count").over(recent), F.lit(0)).cast("long").alias("CardCount30"),
        F.coalesce(F.sum("_amount").over(recent), F.lit(0)).cast("decimal(28,2)").alias("CardAmount30"),
        F.datediff("TransactionDate", F.lag("TransactionDate").over(in_order)).alias("DaysSinceCard"),
    )


def merchant_features(transactions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per merchant and day of business: its frauds that had happened and been confirmed before that day.

    A fraud is known from the later of its own day and the day (UTC) of its
    first confirmation.
    """
    confirmed = disputes.filter((F.upper(F.trim("Outcome")) == "CONFIRMED_FRAUD") & F.col("ReportedAt").isNotNull())
    reported = F.to_date(F.to_utc_timestamp(F.min("ReportedAt"), F.current_timezone()))
    frauds = transactions.join(confirmed.groupBy("TransactionID").agg(reported.alias("_reported")), "TransactionID").select(
        "MerchantID", F.greatest("TransactionDate", "_reported").alias("TransactionDate"), F.lit(1).alias("_frauds"))
    days = transactions.select("MerchantID", "TransactionDate", F.lit(0).alias("_frauds"))
    earlier = Window.partitionBy("MerchantID").orderBy("TransactionDate").rowsBetween(Window.unboundedPreceding, -1)
    daily = days.unionByName(frauds).groupBy("MerchantID", "TransactionDate").agg(F.sum("_frauds").alias("_frauds"))
    return daily.select("MerchantID", "TransactionDate", F.coalesce(F.sum("_frauds").over(earlier), F.lit(0)).cast("long").alias("MerchantFrauds"))


def fraud_training_table(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Store and return one row per cleansed transaction: its confirmed label, if any, and features from earlier days."""
    wh, feeds = Warehouse(spark, warehouse or fresh_run_root(spark, "fraud_training")), Feeds(spark, feed_dir)
    rows = Silver(feeds, as_of).transactions.select("TransactionID", "CardID", "MerchantID", "TransactionDate", "Amount")
    wh.overwrite(rows, TRAINING_INPUT)
    transactions = wh.read(TRAINING_INPUT)
    outcomes = latest_dispute_outcomes(feeds.disputes, transactions).select("TransactionID", "Outcome")
    label = F.when(F.col("Outcome") == "CONFIRMED_FRAUD", True).when(F.col("Outcome") == "NOT_FRAUD", False)
    table = (
        transactions.join(outcomes, "TransactionID", "left")
        .join(card_features(transactions), ["CardID", "TransactionDate"])
        .join(merchant_features(transactions, feeds.disputes), ["MerchantID", "TransactionDate"])
        .select("TransactionID", label.alias("Label"), "CardCount30", "CardAmount30", "DaysSinceCard", "MerchantFrauds")
    )
    wh.overwrite(table, TRAINING)
    return wh.read(TRAINING)
