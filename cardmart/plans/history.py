"""Queries over Type 2 history: current rows, snapshots, change trails and point-in-time lookups.

The dimension histories here are the day-by-day replays of the feeds'
exports (see :mod:`cardmart.plans.gold`), computed in memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.functions.parsing import as_date_col
from cardmart.operators.asof import attach_versions
from cardmart.operators.keys import assign_dense_keys, repeated_keys
from cardmart.operators.merge import differs
from cardmart.plans import gold as G
from cardmart.plans.loaded import Source, dimensions_of
from cardmart.plans.silver import TRANSACTION_SURVIVORS_SQL, Silver
from cardmart.sources.feeds import Feeds

TRACKED_CUSTOMER = G.CUSTOMER_SPEC.tracked


def dimension_history(spark: SparkSession, feeds: Feeds, table: str, last_day=None) -> DataFrame:
    """A dimension's full history from replaying its exports (optionally only up to ``last_day``)."""
    last = as_date_col(last_day) if last_day is not None else None
    batches = G.daily_dimension_batches(feeds)[table]
    if last is not None:
        batches = batches.filter(F.col("_day") <= last)
    return G.replay_dimension(spark, batches, table)


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("IsCurrent"))


def members_with_history_of(dim: DataFrame, key: str) -> DataFrame:
    """All versions of the members that have more than one (a semi join on the repeated keys)."""
    return dim.join(repeated_keys(dim, key).select(key), key, "left_semi")


def valid_on(dim: DataFrame, at) -> DataFrame:
    """The version of each member valid on ``at``: StartDate <= at < EndDate (open end allowed)."""
    day = as_date_col(at)
    return dim.filter((F.col("StartDate") <= day) & (F.col("EndDate").isNull() | (day < F.col("EndDate"))))


def _customers(spark: SparkSession, source: Source) -> DataFrame:
    return dimensions_of(spark, source, "Dim_Customer")["Dim_Customer"]


# -- queries ---------------------------------------------------------------------------

def current_dimension_rows(spark: SparkSession, source: Source) -> DataFrame:
    """The current version of every customer of the Type 2 customer dimension."""
    return current_rows(_customers(spark, source)).select(
        "CustomerID", "FullName", "Gender", "City", "Country", "Email", "Age", "StartDate"
    )


def members_with_history(spark: SparkSession, source: Source) -> DataFrame:
    """Every version of the customers that have more than one version."""
    return members_with_history_of(_customers(spark, source), "CustomerID").select(*G.CUSTOMER_SPEC.columns)


def dimension_as_of_snapshot(spark: SparkSession, source: Source, at="2024-06-30") -> DataFrame:
    """Each customer as the Type 2 dimension recorded them on a past date ``at``."""
    return valid_on(_customers(spark, source), at).select(
        "CustomerID", "FullName", "Gender", "City", "Age", "StartDate", "EndDate"
    )


def scd_history_sample(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The first ``n`` history rows of customers whose records changed, labelled Active or Expired."""
    rows = members_with_history_of(_customers(spark, source), "CustomerID")
    # A sample report: the limit is the feature; planned as a top-n per task.
    top = rows.orderBy("CustomerID", "StartDate").limit(n)
    return top.select(
        "CustomerID", "FullName", "City", "Age", "StartDate", "EndDate", "IsCurrent",
        R.record_status("IsCurrent").alias("RecordStatus"),
    )


def changed_dimension_rows(
    spark: SparkSession, feed_dir: str, history_through="2025-06-30", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Customers whose incoming cleansed record differs from their current version in a tracked column."""
    feeds = Feeds(spark, feed_dir)
    current = current_rows(dimension_history(spark, feeds, "Dim_Customer", history_through))
    incoming = Silver(feeds, as_of).customers
    cur = current.select("CustomerID", *[F.col(c).alias(f"_cur_{c}") for c in TRACKED_CUSTOMER])
    matched = incoming.select("CustomerID", *TRACKED_CUSTOMER).join(cur, "CustomerID")
    flags = {f"{c}Changed": F.coalesce(F.col(c) != F.col(f"_cur_{c}"), F.lit(False)) for c in TRACKED_CUSTOMER}
    out = matched.select("CustomerID", *[v.alias(k) for k, v in flags.items()])
    any_change = None
    for k in flags:
        any_change = F.col(k) if any_change is None else any_change | F.col(k)
    return out.filter(any_change).select("CustomerID", "CityChanged", "FullNameChanged", "GenderChanged", "AgeChanged")


def assign_surrogate_keys(spark: SparkSession, feed_dir: str, offset: int = 0, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dense, repeatable keys above ``offset`` for the cleansed customers, in CustomerID order."""
    ids = Silver(Feeds(spark, feed_dir), as_of).customers.select("CustomerID").distinct()
    return assign_dense_keys(ids, ["CustomerID"], "CustomerKey", offset).select("CustomerID", "CustomerKey")


def change_trail(dim: DataFrame, key: str, tracked) -> DataFrame:
    """Per version but the first of each member: the tracked columns that changed, old and new value as text.

    Null-safe: a change to or from null counts. The window holds one member's versions.
    """
    w = Window.partitionBy(key).orderBy("StartDate")
    with_prev = dim.select(
        key, "StartDate", F.row_number().over(w).alias("_n"),
        *[F.col(c).cast("string").alias(c) for c in tracked],
        *[F.lag(F.col(c).cast("string")).over(w).alias(f"_old_{c}") for c in tracked],
    )
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("ColumnName"),
                F.col(f"_old_{c}").alias("OldValue"),
                F.col(c).alias("NewValue"),
                (~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias("_changed"),
            )
            for c in tracked
        ]
    )
    exploded = with_prev.filter(F.col("_n") > 1).select(key, "StartDate", F.explode(changes).alias("c"))
    return exploded.filter("c._changed").select(key, "StartDate", "c.ColumnName", "c.OldValue", "c.NewValue")


def scd_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """For each new customer version, the tracked columns that changed with their old and new values."""
    return change_trail(_customers(spark, source), "CustomerID", TRACKED_CUSTOMER)


def dimension_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """The change trail of all three Type 2 dimensions: which tracked column changed, old and new value."""
    dims, out = dimensions_of(spark, source, *G.DIMENSIONS), None
    for table, spec in G.DIMENSIONS.items():
        trail = change_trail(dims[table], spec.natural_key, spec.tracked)
        part = trail.select(F.lit(table).alias("Dimension"), F.col(spec.natural_key).alias("NaturalKey"),
                            "StartDate", "ColumnName", "OldValue", "NewValue")
        out = part if out is None else out.unionByName(part)
    return out


def dimension_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Versions opened and closed per dimension and day."""
    dims, events = dimensions_of(spark, source, *G.DIMENSIONS), None
    for table in ("Dim_Customer", "Dim_Card", "Dim_Merchant"):
        dim = dims[table]
        opened = dim.select(F.lit(table).alias("Dimension"), F.col("StartDate").alias("ChangeDate"),
                            F.lit(1).alias("_o"), F.lit(0).alias("_c"))
        closed = dim.filter(F.col("EndDate").isNotNull()).select(
            F.lit(table).alias("Dimension"), F.col("EndDate").alias("ChangeDate"), F.lit(0).alias("_o"), F.lit(1).alias("_c")
        )
        part = opened.unionByName(closed)
        events = part if events is None else events.unionByName(part)
    return events.groupBy("Dimension", "ChangeDate").agg(
        F.sum("_o").cast("long").alias("VersionsOpened"), F.sum("_c").cast("long").alias("VersionsClosed")
    )


def null_safe_dimension_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of the three dimensions when a tracked value that appears or disappears counts as a change, too.

    ``NullChangeOnly`` marks versions that the plain comparison would not have opened after the one before.
    """
    batches, parts = G.daily_dimension_batches(Feeds(spark, feed_dir)), []
    for table, spec in G.DIMENSIONS.items():
        in_order = Window.partitionBy(spec.natural_key).orderBy("StartDate")
        versions = G.replay_dimension(spark, batches[table], table, nulls_count=True).withColumn("_new", F.struct(*spec.tracked))
        versions = versions.withColumn("_old", F.lag("_new").over(in_order))
        parts.append(versions.select(
            F.lit(table).alias("Dimension"), F.col(spec.natural_key).alias("MemberID"), "StartDate", "EndDate", "IsCurrent",
            (F.col("_old").isNotNull() & ~differs("_old", "_new", spec.tracked)).alias("NullChangeOnly")))
    return reduce(DataFrame.unionByName, parts)


def merchant_reclassification_impact(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fraud per version of merchants with two or more versions, by the transaction date."""
    feeds = Feeds(spark, feed_dir)
    versions = members_with_history_of(dimension_history(spark, feeds, "Dim_Merchant"), "MerchantID")
    tx = Silver(feeds, as_of).transactions.select("MerchantID", "TransactionDate", "IsFraud")
    bound = attach_versions(
        tx, versions.select("MerchantID", "StartDate", "EndDate"), "MerchantID", "TransactionDate",
        ["StartDate"], prefix="_v_",
    )
    per_version = bound.filter(F.col("_v_StartDate").isNotNull()).groupBy(
        "MerchantID", F.col("_v_StartDate").alias("StartDate")
    ).agg(F.count(F.lit(1)).alias("_tx"), R.fraud_count("IsFraud").alias("_fraud"))
    out = versions.select("MerchantID", "StartDate", "EndDate", "MerchantCategory", "RiskLevel").join(
        per_version, ["MerchantID", "StartDate"], "left"
    )
    tx_count = F.coalesce(F.col("_tx"), F.lit(0)).cast("long")
    fraud = F.coalesce(F.col("_fraud"), F.lit(0)).cast("long")
    return out.select(
        "MerchantID", "StartDate", "EndDate", "MerchantCategory", "RiskLevel",
        tx_count.alias("Transactions"), fraud.alias("FraudCount"), R.rate_pct(fraud, tx_count).alias("FraudRatePct"),
    )


def point_in_time_fact_attributes(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each transaction with the merchant risk valid on its transaction date and the current risk."""
    feeds = Feeds(spark, feed_dir)
    merchants = dimension_history(spark, feeds, "Dim_Merchant")
    tx = Silver(feeds, as_of).transactions.select("TransactionID", "MerchantID", "TransactionDate")
    at_date = attach_versions(
        tx, merchants.select("MerchantID", "StartDate", "EndDate", "RiskLevel", "IsHighRisk"),
        "MerchantID", "TransactionDate", ["StartDate", "RiskLevel", "IsHighRisk"], prefix="_at_",
    )
    now = current_rows(merchants).select("MerchantID", F.col("RiskLevel").alias("RiskLevelNow"))
    return at_date.join(now, "MerchantID", "left").select(
        "TransactionID", "MerchantID", F.col("_at_StartDate").alias("VersionStart"),
        F.col("_at_RiskLevel").alias("RiskLevelAtDate"), F.col("_at_IsHighRisk").alias("IsHighRiskAtDate"),
        "RiskLevelNow",
    )


def resolve_surrogate_keys(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each cleansed transaction bound to the current customer, card and merchant versions (null on a miss)."""
    feeds = Feeds(spark, feed_dir)
    out = Silver(feeds, as_of).transactions.select("TransactionID", "CustomerID", "CardID", "MerchantID")
    for table, prefix in (("Dim_Customer", "Customer"), ("Dim_Card", "Card"), ("Dim_Merchant", "Merchant")):
        nk = G.DIMENSIONS[table].natural_key
        cur = current_rows(dimension_history(spark, feeds, table)).select(
            nk, F.col("StartDate").alias(f"{prefix}VersionStart")
        )
        out = out.join(cur, nk, "left")
    return out.select("TransactionID", "CustomerVersionStart", "CardVersionStart", "MerchantVersionStart")


def replayed_loads(feeds: Feeds) -> DataFrame:
    """The row each TransactionID is first loaded with when the payment exports are replayed day by day."""
    return G.first_loads(G.daily_payment_batches(feeds)).withColumnRenamed("_day", "LoadedOn")


def stale_fact_corrections(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loaded facts whose later re-sent values differ, since loaded transactions are never corrected."""
    feeds = Feeds(spark, feed_dir)
    loaded = replayed_loads(feeds).select(
        "TransactionID", "LoadedOn", F.col("Amount").alias("LoadedAmount"), F.col("FraudScore").alias("LoadedScore")
    )
    latest = Silver(feeds, as_of).transactions.select(
        "TransactionID", F.col("Amount").alias("LatestAmount"), F.col("FraudScore").alias("LatestScore"),
        F.col("LoadDate").alias("LatestLoadDate"),
    )
    both = loaded.join(latest, "TransactionID")
    differs = ~F.col("LoadedAmount").eqNullSafe(F.col("LatestAmount")) | ~F.col("LoadedScore").eqNullSafe(
        F.col("LatestScore")
    )
    return both.filter(differs).select(
        "TransactionID", "LoadedOn", "LoadedAmount", "LatestAmount", "LoadedScore", "LatestScore", "LatestLoadDate"
    )


# -- reference SQL ---------------------------------------------------------------------
# DuckDB statement for the corrections report: each export day's payments de-duplicated
# within the day and cleansed as of that day, the first loaded row per TransactionID
# compared with the latest silver row. Used by the tests.

_DAILY_SURVIVORS = TRANSACTION_SURVIVORS_SQL.replace(
    "PARTITION BY TransactionID ORDER BY", "PARTITION BY TransactionID, substr(LoadDate, 1, 10) ORDER BY"
)

STALE_FACT_CORRECTIONS_SQL = f"""
SELECT l.TransactionID, l.LoadedOn, l.Amount AS LoadedAmount, s.Amount AS LatestAmount,
       l.FraudScore AS LoadedScore, s.FraudScore AS LatestScore, s.LoadDate AS LatestLoadDate
FROM (SELECT *, CAST(substr(LoadDate, 1, 10) AS DATE) AS LoadedOn FROM ({_DAILY_SURVIVORS})
      WHERE Amount > 0 AND TransactionDate <= CAST(substr(LoadDate, 1, 10) AS DATE)
      QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY LoadedOn) = 1) l
JOIN silver_transactions s USING (TransactionID)
WHERE l.Amount IS DISTINCT FROM s.Amount OR l.FraudScore IS DISTINCT FROM s.FraudScore
"""
