"""Fraud and spend analytics over the cleansed transactions.

Every query aggregates first and joins second: transactions are reduced to
one row per (card, month), (customer, month), (card, day) or day before they
meet a dimension or a window, so windows run over days per card or over the
calendar, never over a hot key's transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.functions.parsing import as_date_col
from cardmart.operators.graph import connected_components
from cardmart.plans import gold as G
from cardmart.plans.batches import export_day
from cardmart.plans.loaded import Source, silver_of
from cardmart.plans.silver import Silver, build_silver_transactions, silver_transactions_sql
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import fresh_run_root


def _year_month(df: DataFrame, date_col: str = "TransactionDate") -> DataFrame:
    return df.withColumns({"Year": F.year(date_col), "Month": F.month(date_col)})


def card_utilisation_monthly(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly card spend against the card's credit limit."""
    silver = silver_of(spark, source, as_of)
    monthly = _year_month(silver.transactions).groupBy("CardID", "Year", "Month").agg(F.sum("Amount").alias("Spend"))
    cards = silver.cards.select("CardID", "CreditLimit")
    return monthly.join(cards, "CardID").select(
        "CardID", "Year", "Month", "Spend", "CreditLimit",
        R.ratio_pct(F.col("Spend"), F.col("CreditLimit")).alias("UtilisationPct"),
    )


def customer_activity_cohorts(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer retention by cohort of first transaction month."""
    tx = silver_of(spark, source, as_of).transactions
    month_index = F.year("TransactionDate") * 12 + F.month("TransactionDate") - 1
    active = tx.select("CustomerID", month_index.alias("_m")).distinct()
    cohorts = active.groupBy("CustomerID").agg(F.min("_m").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("CohortSize"))
    per_month = active.join(cohorts, "CustomerID").groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("_since")).agg(
        F.count(F.lit(1)).alias("ActiveCustomers")
    )
    label = F.format_string("%04d-%02d", (F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int"))
    return per_month.join(sizes, "_cohort").select(
        label.alias("CohortMonth"), F.col("_since").cast("int").alias("MonthsSince"), "CohortSize", "ActiveCustomers"
    )


def latest_dispute_outcomes(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Per disputed TransactionID: event count, first and last report, and the latest event's outcome.

    ``max_by`` over (ReportedAt, ReportID) is a partial aggregate, so a
    transaction with many case events is combined map-side.
    """
    latest = F.max_by(F.struct("Outcome", "ReasonCode"), F.struct("ReportedAt", "ReportID"))
    per_tx = disputes.groupBy("TransactionID").agg(
        F.count(F.lit(1)).alias("Events"),
        F.min("ReportedAt").alias("FirstReportedAt"),
        F.max("ReportedAt").alias("LastReportedAt"),
        latest.alias("_latest"),
    )
    known = payments.select("TransactionID").filter(F.col("TransactionID").isNotNull()).distinct()
    known = known.withColumn("KnownTransaction", F.lit(True))
    return per_tx.join(known, "TransactionID", "left").select(
        "TransactionID", "Events", "FirstReportedAt", "LastReportedAt",
        F.upper(F.trim("_latest.Outcome")).alias("Outcome"), F.col("_latest.ReasonCode").alias("ReasonCode"),
        F.coalesce("KnownTransaction", F.lit(False)).alias("KnownTransaction"),
    )


def dispute_outcomes_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current outcome of every disputed transaction from its case events."""
    feeds = Feeds(spark, feed_dir)
    return latest_dispute_outcomes(feeds.disputes, feeds.payments)


def confirmed_outcomes(feeds: Feeds) -> DataFrame:
    """Disputed TransactionIDs whose latest outcome confirms fraud (``Confirmed`` true) or rules it out (false)."""
    outcomes = latest_dispute_outcomes(feeds.disputes, feeds.payments).select("TransactionID", "Outcome")
    confirmed = outcomes.filter(F.col("Outcome").isin("CONFIRMED_FRAUD", "NOT_FRAUD"))
    return confirmed.withColumn("Confirmed", F.col("Outcome") == "CONFIRMED_FRAUD")


def labeled_transactions(silver: Silver, feeds: Feeds) -> DataFrame:
    """Cleansed transactions with a confirmed dispute label: 1 for CONFIRMED_FRAUD, 0 for NOT_FRAUD."""
    return silver.transactions.join(confirmed_outcomes(feeds), "TransactionID")


def fraud_rule_vs_disputes(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fraud rule's flags against confirmed dispute outcomes."""
    feeds = Feeds(spark, feed_dir)
    labeled = labeled_transactions(Silver(feeds, as_of), feeds)
    return labeled.groupBy(F.coalesce("IsFraud", F.lit(False)).alias("RuleFlag"), "Confirmed").agg(
        F.count(F.lit(1)).alias("Transactions")
    )


def approx_distinct_cards_per_merchant(
    spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct cards per merchant and month (HyperLogLog++, relative error ``rsd``)."""
    tx = _year_month(silver_of(spark, source, as_of).transactions)
    return tx.groupBy("MerchantID", "Year", "Month").agg(
        F.approx_count_distinct("CardID", rsd).cast("double").alias("ApproxDistinctCards")
    )


def amount_quantiles_by_category(
    spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 95th percentile amounts per merchant category.

    ``percentile_approx`` keeps a mergeable quantile summary per partition
    and returns values of the data within a rank error of 1/``accuracy``.
    """
    silver = silver_of(spark, source, as_of)
    tx = silver.transactions.join(silver.merchants.select("MerchantID", "MerchantCategory"), "MerchantID", "left")
    q = F.percentile_approx(F.col("Amount").cast("double"), [0.5, 0.9, 0.95], accuracy)
    return tx.groupBy("MerchantCategory").agg(q.alias("_q")).select(
        "MerchantCategory", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"), F.col("_q")[2].alias("P95")
    )


def sampled_fraud_rate(
    spark: SparkSession, source: Source, fraction: float = 0.1, as_of=DEFAULT_AS_OF, seed: int = 20260131
) -> DataFrame:
    """The yearly fraud rate estimated from a Bernoulli sample of the transactions (sampling is the feature)."""
    sample = silver_of(spark, source, as_of).transactions.sample(withReplacement=False, fraction=fraction, seed=seed)
    per_year = sample.groupBy(F.year("TransactionDate").alias("Year")).agg(
        F.count(F.lit(1)).alias("SampledTransactions"), R.fraud_count("IsFraud").alias("_fraud")
    )
    return per_year.select(
        "Year", "SampledTransactions",
        (F.col("_fraud") * 100.0 / F.col("SampledTransactions")).alias("EstimatedFraudRatePct"),
    )


def heavy_hitter_cards(spark: SparkSession, source: Source, share: float = 0.005, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cards carrying at least ``share`` of all transactions, with their transaction count.

    Counts are exact (a partial aggregate per card), which satisfies any
    approximate heavy-hitter bound; the threshold needs the total, one scalar.
    """
    tx = silver_of(spark, source, as_of).transactions
    per_card = tx.groupBy("CardID").agg(F.count(F.lit(1)).alias("_n"))
    total = tx.count()
    return per_card.filter(F.col("_n") >= F.lit(share * total)).select(
        "CardID", F.col("_n").cast("double").alias("EstimatedCount")
    )


def orphan_transactions(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed transactions whose customer, card or merchant is missing from the cleansed reference tables."""
    silver = silver_of(spark, source, as_of)
    out = silver.transactions.select("TransactionID", "CustomerID", "CardID", "MerchantID")
    for key, table, flag in (
        ("CustomerID", silver.customers, "MissingCustomer"),
        ("CardID", silver.cards, "MissingCard"),
        ("MerchantID", silver.merchants, "MissingMerchant"),
    ):
        present = table.select(key).withColumn(f"_has_{key}", F.lit(True))
        out = out.join(present, key, "left").withColumn(flag, F.col(f"_has_{key}").isNull())
    return out.filter(F.col("MissingCustomer") | F.col("MissingCard") | F.col("MissingMerchant")).select(
        "TransactionID", "MissingCustomer", "MissingCard", "MissingMerchant"
    )


def card_owner_mismatch(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transactions made on a card that belongs to a different customer."""
    silver = silver_of(spark, source, as_of)
    cards = silver.cards.select("CardID", F.col("CustomerID").alias("CardCustomerID"))
    joined = silver.transactions.join(cards, "CardID")
    return joined.filter(F.col("CustomerID") != F.col("CardCustomerID")).select(
        "TransactionID", "CardID", F.col("CustomerID").alias("TransactionCustomerID"), "CardCustomerID"
    )


def expired_card_usage(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transactions made after the card's expiry date."""
    silver = silver_of(spark, source, as_of)
    cards = silver.cards.filter(F.col("ExpiryDate").isNotNull()).select("CardID", "ExpiryDate")
    joined = silver.transactions.join(cards, "CardID").filter(F.col("ExpiryDate") < F.col("TransactionDate"))
    return joined.select(
        "TransactionID", "CardID", "ExpiryDate", "TransactionDate",
        F.datediff("TransactionDate", "ExpiryDate").alias("DaysPastExpiry"),
    )


def card_velocity_flags(spark: SparkSession, source: Source, limit: int = 15, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per card and day: transactions in the trailing seven days, their value, and a burst flag."""
    tx = silver_of(spark, source, as_of).transactions
    daily = tx.groupBy("CardID", "TransactionDate").agg(
        F.count(F.lit(1)).alias("DayCount"), F.sum("Amount").alias("_day_amount")
    )
    trailing = (
        Window.partitionBy("CardID").orderBy(F.unix_date("TransactionDate")).rangeBetween(-6, 0)
    )
    return daily.select(
        "CardID", "TransactionDate", "DayCount",
        F.sum("DayCount").over(trailing).cast("long").alias("Window7Count"),
        F.sum("_day_amount").over(trailing).cast("decimal(28,2)").alias("Window7Amount"),
    ).withColumn("Flagged", F.col("Window7Count") >= limit)


def rolling_fraud_rate(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily fraud counts with the fraud rate over the trailing ``days`` days.

    The window runs over the daily totals - one row per calendar day - so its
    single ordered partition is bounded by the calendar, not by the data.
    """
    tx = silver_of(spark, source, as_of).transactions
    daily = tx.groupBy("TransactionDate").agg(
        F.count(F.lit(1)).alias("DayTransactions"), R.fraud_count("IsFraud").alias("DayFraud")
    )
    trailing = Window.orderBy(F.unix_date("TransactionDate")).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "TransactionDate", "DayTransactions", "DayFraud",
        F.sum("DayTransactions").over(trailing).cast("long").alias("Trailing30Transactions"),
        F.sum("DayFraud").over(trailing).cast("long").alias("Trailing30Fraud"),
    )
    return out.withColumn(
        "Trailing30FraudRatePct", R.rate_pct(F.col("Trailing30Fraud"), F.col("Trailing30Transactions"))
    )


LAG_BUCKETS = [("negative", None, -1), ("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None)]


def late_arrival_profile(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many days after their transaction date cleansed transactions arrive, and their fraud share."""
    tx = silver_of(spark, source, as_of).transactions
    lag = F.datediff(export_day(), F.col("TransactionDate"))
    bucket = None
    for name, lo, hi in LAG_BUCKETS:
        cond = (lag >= lo) if lo is not None else F.lit(True)
        cond = cond & (lag <= hi) if hi is not None else cond
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    per_bucket = tx.groupBy(bucket.alias("Bucket")).agg(
        F.count(F.lit(1)).alias("Transactions"), R.fraud_count("IsFraud").alias("FraudCount")
    )
    # At most six bucket rows: the share window is tiny.
    total = F.sum("Transactions").over(Window.partitionBy())
    return per_bucket.withColumn("SharePct", R.rate_pct(F.col("Transactions"), total))


def _two_runs(feeds: Feeds, first_through, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    cut = as_date_col(first_through)
    first = build_silver_transactions(feeds.payments.filter(export_day() <= cut), cut)
    second = build_silver_transactions(feeds.payments, as_of)
    return first, second


def new_transactions_only(
    spark: SparkSession, feed_dir: str, first_through="2025-06-30", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Cleansed transactions a second load would add because their TransactionID is not yet loaded."""
    first, second = _two_runs(Feeds(spark, feed_dir), first_through, as_of)
    fresh = second.join(first.select("TransactionID"), "TransactionID", "left_anti")
    return fresh.select("TransactionID", "TransactionDate", "LoadDate", "Amount")


def late_transaction_catchup(
    spark: SparkSession, feed_dir: str, first_through="2025-06-30", as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Transactions a later load appends although their date falls within an earlier load's window.

    Two fact loads into one store: first the exports up to ``first_through``
    (cleansed as of that day), then everything (as of ``as_of``); the second
    load skips IDs the first loaded. Its rows dated within the first window
    are the late arrivals.
    """
    feeds = Feeds(spark, feed_dir)
    cut = as_date_col(first_through)
    store = G.StarStore(spark, warehouse or fresh_run_root(spark, "catchup"))
    first, second = _two_runs(feeds, first_through, as_of)
    cut_day = dt.date.fromisoformat(str(first_through))
    as_of_day = dt.date.fromisoformat(str(as_of))
    empty = {t: G.empty_dimension_batch(spark, t) for t in G.DIMENSIONS}
    G.load_batch(store, empty, first.withColumn("_day", cut), cut_day, one_row_per_transaction=True)
    result = G.load_batch(store, empty, second.withColumn("_day", as_date_col(as_of)), as_of_day, one_row_per_transaction=True)
    appended = store.wh.read_batch(store.name("Fact_Transactions"), result.batch).select("TransactionID")
    # The load has stored the second run's cleansed payments, so they aren't cleansed again.
    cleansed = store.wh.read_batch(store.name(store.STAGED), 0).filter(F.col("TransactionDate") <= cut)
    late = cleansed.join(appended, "TransactionID", "left_semi")
    return late.select("TransactionID", "TransactionDate", "LoadDate", "Amount", "IsFraud")


def shared_card_links(silver: Silver) -> DataFrame:
    """Customer pairs linked by a transaction on a card another customer owns (distinct pairs)."""
    cards = silver.cards.select("CardID", F.col("CustomerID").alias("_owner"))
    used = silver.transactions.select("CustomerID", "CardID").distinct()
    links = used.join(cards, "CardID").filter(F.col("CustomerID") != F.col("_owner"))
    return links.select(F.col("CustomerID").alias("src"), F.col("_owner").alias("dst")).distinct()


def linked_customer_groups(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers grouped by shared cards, to surface possible fraud rings (groups of two or more)."""
    components = connected_components(shared_card_links(silver_of(spark, source, as_of)))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("GroupSize"))
    return components.join(sizes, "component").filter(F.col("GroupSize") >= 2).select(
        F.col("vertex").alias("CustomerID"), F.col("component").alias("GroupID"), "GroupSize"
    )


# -- reference SQL ---------------------------------------------------------------------
# DuckDB statements over the silver relations (see silver.with_silver_sql) and the raw
# feeds, used by the tests to check the DataFrame versions.

def _pct(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) > 0 THEN ((({n}) * 20000 + ({d})) // (2 * ({d}))) / 100.0 END"


CARD_UTILISATION_MONTHLY_SQL = """
SELECT t.CardID, year(TransactionDate) AS Year, month(TransactionDate) AS Month, sum(Amount) AS Spend,
       any_value(k.CreditLimit) AS CreditLimit,
       round(CAST(sum(Amount) AS DECIMAL(38,8)) * 100 / any_value(k.CreditLimit), 2) AS UtilisationPct
FROM silver_transactions t JOIN silver_cards k ON t.CardID = k.CardID GROUP BY 1, 2, 3
"""

_ACTIVE_MONTHS = """(SELECT DISTINCT CustomerID, year(TransactionDate) * 12 + month(TransactionDate) - 1 AS m
                      FROM silver_transactions)"""

CUSTOMER_ACTIVITY_COHORTS_SQL = f"""
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS CohortMonth, a.m - c.cohort AS MonthsSince,
       any_value(s.CohortSize) AS CohortSize, count(*) AS ActiveCustomers
FROM {_ACTIVE_MONTHS} a
JOIN (SELECT CustomerID, min(m) AS cohort FROM {_ACTIVE_MONTHS} GROUP BY 1) c USING (CustomerID)
JOIN (SELECT cohort, count(*) AS CohortSize
      FROM (SELECT CustomerID, min(m) AS cohort FROM {_ACTIVE_MONTHS} GROUP BY 1) GROUP BY 1) s USING (cohort)
GROUP BY c.cohort, a.m - c.cohort
"""

DISPUTE_OUTCOMES_LATEST_SQL = """
SELECT agg.TransactionID, Events, FirstReportedAt, LastReportedAt, upper(trim(l.Outcome)) AS Outcome, l.ReasonCode,
       agg.TransactionID IN (SELECT TransactionID FROM card_payments WHERE TransactionID IS NOT NULL) AS KnownTransaction
FROM (SELECT TransactionID, count(*) AS Events, min(ReportedAt) AS FirstReportedAt, max(ReportedAt) AS LastReportedAt
      FROM disputes GROUP BY 1) agg
JOIN (SELECT TransactionID, Outcome, ReasonCode FROM disputes
      QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY ReportedAt DESC, ReportID DESC) = 1) l
USING (TransactionID)
"""

FRAUD_RULE_VS_DISPUTES_SQL = f"""
SELECT coalesce(t.IsFraud, false) AS RuleFlag, o.Outcome = 'CONFIRMED_FRAUD' AS Confirmed, count(*) AS Transactions
FROM silver_transactions t JOIN ({DISPUTE_OUTCOMES_LATEST_SQL}) o USING (TransactionID)
WHERE o.Outcome IN ('CONFIRMED_FRAUD', 'NOT_FRAUD') GROUP BY 1, 2
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT TransactionID,
         NOT (CustomerID IN (SELECT CustomerID FROM silver_customers)) AS MissingCustomer,
         NOT (CardID IN (SELECT CardID FROM silver_cards)) AS MissingCard,
         NOT (MerchantID IN (SELECT MerchantID FROM silver_merchants)) AS MissingMerchant
  FROM silver_transactions)
WHERE MissingCustomer OR MissingCard OR MissingMerchant
"""

CARD_OWNER_MISMATCH_SQL = """
SELECT t.TransactionID, t.CardID, t.CustomerID AS TransactionCustomerID, k.CustomerID AS CardCustomerID
FROM silver_transactions t JOIN silver_cards k ON t.CardID = k.CardID WHERE t.CustomerID <> k.CustomerID
"""

EXPIRED_CARD_USAGE_SQL = """
SELECT t.TransactionID, t.CardID, k.ExpiryDate, t.TransactionDate,
       CAST(datediff('day', k.ExpiryDate, t.TransactionDate) AS INTEGER) AS DaysPastExpiry
FROM silver_transactions t JOIN silver_cards k ON t.CardID = k.CardID WHERE k.ExpiryDate < t.TransactionDate
"""

CARD_VELOCITY_FLAGS_SQL = """
SELECT CardID, TransactionDate, DayCount, sum(DayCount) OVER w AS Window7Count, sum(amt) OVER w AS Window7Amount,
       sum(DayCount) OVER w >= 15 AS Flagged
FROM (SELECT CardID, TransactionDate, count(*) AS DayCount, sum(Amount) AS amt FROM silver_transactions GROUP BY 1, 2)
WINDOW w AS (PARTITION BY CardID ORDER BY TransactionDate RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

ROLLING_FRAUD_RATE_SQL = f"""
SELECT TransactionDate, DayTransactions, DayFraud, t30 AS Trailing30Transactions, f30 AS Trailing30Fraud,
       {_pct("f30", "t30")} AS Trailing30FraudRatePct
FROM (SELECT *, sum(DayTransactions) OVER w AS t30, sum(DayFraud) OVER w AS f30
      FROM (SELECT TransactionDate, count(*) AS DayTransactions, count_if(coalesce(IsFraud, false)) AS DayFraud
            FROM silver_transactions GROUP BY 1)
      WINDOW w AS (ORDER BY TransactionDate RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW))
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT Bucket, count(*) AS Transactions, count_if(coalesce(IsFraud, false)) AS FraudCount,
       {_pct("count(*)", "(SELECT count(*) FROM silver_transactions)")} AS SharePct
FROM (SELECT *, CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7'
                     WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS Bucket
      FROM (SELECT *, datediff('day', TransactionDate, CAST(substr(LoadDate, 1, 10) AS DATE)) AS lag
            FROM silver_transactions))
GROUP BY 1
"""


# -- monitoring reports -------------------------------------------------------------------

def merchant_monthly_fraud_drift(
    spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, months: int = 12, factor: float = 2.0
) -> DataFrame:
    """Per merchant and month, the fraud rate against the merchant's trailing ``months``-month rate.

    A month is flagged when its rate is at least ``factor`` times the trailing rate (or the trailing rate
    is 0 while the month has fraud). The window runs over one merchant's
    monthly totals, so it holds at most one row per calendar month.
    """
    tx = silver_of(spark, source, as_of).transactions
    month = F.year("TransactionDate") * 12 + F.month("TransactionDate") - 1
    monthly = tx.groupBy("MerchantID", month.alias("_m")).agg(
        F.count(F.lit(1)).alias("Transactions"), R.fraud_count("IsFraud").alias("FraudCount")
    )
    trailing = Window.partitionBy("MerchantID").orderBy("_m").rangeBetween(-months, -1)
    out = monthly.select(
        "MerchantID",
        F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int")).alias("Month"),
        "Transactions", "FraudCount",
        R.rate_pct(F.col("FraudCount"), F.col("Transactions")).alias("FraudRatePct"),
        F.coalesce(F.sum("Transactions").over(trailing), F.lit(0)).cast("long").alias("TrailingTransactions"),
        F.coalesce(F.sum("FraudCount").over(trailing), F.lit(0)).cast("long").alias("TrailingFraud"),
    )
    out = out.withColumn("TrailingFraudRatePct", R.rate_pct(F.col("TrailingFraud"), F.col("TrailingTransactions")))
    # month rate >= factor x trailing rate, compared as cross products of counts.
    higher = F.col("FraudCount") * F.col("TrailingTransactions") >= F.lit(factor) * F.col("TrailingFraud") * F.col(
        "Transactions"
    )
    drift = (F.col("TrailingTransactions") > 0) & (
        ((F.col("TrailingFraud") == 0) & (F.col("FraudCount") > 0)) | ((F.col("TrailingFraud") > 0) & higher)
    )
    return out.withColumn("Drift", drift)


def dispute_resolution_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per reason code of the latest case event: disputes, resolved share and days to resolution.

    A dispute is resolved when its latest outcome is CONFIRMED_FRAUD or
    NOT_FRAUD; its resolution time is the days from its first to its last
    report.
    """
    feeds = Feeds(spark, feed_dir)
    latest = latest_dispute_outcomes(feeds.disputes, feeds.payments)
    resolved = F.col("Outcome").isin("CONFIRMED_FRAUD", "NOT_FRAUD")
    days = F.datediff(F.to_date("LastReportedAt"), F.to_date("FirstReportedAt"))
    per_reason = latest.groupBy("ReasonCode").agg(
        F.count(F.lit(1)).alias("Disputes"),
        F.count_if(resolved).alias("Resolved"),
        F.count_if(F.col("Outcome") == "CONFIRMED_FRAUD").alias("ConfirmedFraud"),
        F.avg(F.when(resolved, days)).alias("_avg_days"),
        F.max(F.when(resolved, days)).alias("MaxDaysToResolve"),
    )
    return per_reason.select(
        "ReasonCode", "Disputes", "Resolved", "ConfirmedFraud",
        R.rate_pct(F.col("Disputes") - F.col("Resolved"), F.col("Disputes")).alias("PendingPct"),
        F.round("_avg_days", 2).alias("AvgDaysToResolve"), "MaxDaysToResolve",
    )


MERCHANT_MONTHLY_FRAUD_DRIFT_SQL = f"""
SELECT MerchantID, printf('%04d-%02d', m // 12, m % 12 + 1) AS Month, Transactions, FraudCount,
       {_pct("FraudCount", "Transactions")} AS FraudRatePct, tt AS TrailingTransactions, tf AS TrailingFraud,
       {_pct("tf", "tt")} AS TrailingFraudRatePct,
       tt > 0 AND ((tf = 0 AND FraudCount > 0)
         OR (tf > 0 AND FraudCount * tt >= 2.0 * tf * Transactions)) AS Drift
FROM (SELECT *, coalesce(sum(Transactions) OVER w, 0) AS tt, coalesce(sum(FraudCount) OVER w, 0) AS tf
      FROM (SELECT MerchantID, year(TransactionDate) * 12 + month(TransactionDate) - 1 AS m, count(*) AS Transactions,
                   count_if(coalesce(IsFraud, false)) AS FraudCount
            FROM silver_transactions GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY MerchantID ORDER BY m RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING))
"""

DISPUTE_RESOLUTION_TIMES_SQL = f"""
SELECT ReasonCode, count(*) AS Disputes, count_if(resolved) AS Resolved,
       count_if(Outcome = 'CONFIRMED_FRAUD') AS ConfirmedFraud,
       {_pct("count(*) - count_if(resolved)", "count(*)")} AS PendingPct,
       round(avg(CASE WHEN resolved THEN d END), 2) AS AvgDaysToResolve, max(CASE WHEN resolved THEN d END) AS MaxDaysToResolve
FROM (SELECT *, coalesce(Outcome IN ('CONFIRMED_FRAUD', 'NOT_FRAUD'), false) AS resolved,
             datediff('day', CAST(FirstReportedAt AS DATE), CAST(LastReportedAt AS DATE)) AS d
      FROM ({DISPUTE_OUTCOMES_LATEST_SQL}))
GROUP BY 1
"""

_FIRST_RUN = silver_transactions_sql(
    "(SELECT * FROM card_payments WHERE CAST(substr(LoadDate, 1, 10) AS DATE) <= DATE '2025-06-30')", "2025-06-30"
)

NEW_TRANSACTIONS_ONLY_SQL = f"""
SELECT TransactionID, TransactionDate, LoadDate, Amount FROM silver_transactions
WHERE TransactionID NOT IN (SELECT TransactionID FROM ({_FIRST_RUN}))
"""

LATE_TRANSACTION_CATCHUP_SQL = f"""
SELECT TransactionID, TransactionDate, LoadDate, Amount, IsFraud FROM silver_transactions
WHERE TransactionID NOT IN (SELECT TransactionID FROM ({_FIRST_RUN})) AND TransactionDate <= DATE '2025-06-30'
"""
