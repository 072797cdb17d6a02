"""Reporting marts over the cleansed transactions and the star schema.

Every mart is a plain aggregate that Spark runs as a partial (map-side) plus
final aggregation, so a hot merchant or customer is combined per map task
before anything is shuffled. Dimension lookups are left joins on exact natural
IDs against one-row-per-key silver tables; join strategy is left to adaptive
execution, which broadcasts a side only after measuring it at run time and
splits skewed partitions of a sort-merge join otherwise.

``source`` is the folder of the feeds, or a loaded warehouse whose stored tables are read.

"Standard measures" are: Transactions (rows), TotalAmount (sum of Amount),
FraudCount (IsFraud true; a null flag is not fraud) and FraudRatePct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.plans.loaded import Source, silver_of
from cardmart.plans.silver import Silver


def standard_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("Transactions"),
        F.sum("Amount").alias("TotalAmount"),
        R.fraud_count("IsFraud").alias("FraudCount"),
    ]


def with_fraud_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("FraudRatePct", R.rate_pct(F.col("FraudCount"), F.col("Transactions")))


def measures_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return with_fraud_rate(df.groupBy(*group_cols).agg(*standard_measures()))


def star(silver: Silver) -> DataFrame:
    """Cleansed transactions with their customer, card and merchant attributes.

    Left joins on exact IDs; a miss leaves the dimension columns null and the
    transaction is kept, so totals reconcile with the transactions alone.
    """
    tx = silver.transactions
    customers = silver.customers.select("CustomerID", "AgeGroup", F.col("FullName").alias("CustomerName"))
    cards = silver.cards.select("CardID", "CardTier", F.col("CustomerID").alias("CardCustomerID"))
    merchants = silver.merchants.select(
        "MerchantID", "MerchantName", "MerchantCategory", "RiskLevel", "MerchantSegment", "IsHighRisk"
    )
    return tx.join(customers, "CustomerID", "left").join(cards, "CardID", "left").join(merchants, "MerchantID", "left")


# -- summaries over the transactions -----------------------------------------------

def summarize_fraud(transactions: DataFrame) -> DataFrame:
    """One row: totals, fraud share and value, and the mean fraud score.

    An empty input gives counts of 0 and null for the other measures.
    """
    flag = F.coalesce(F.col("IsFraud"), F.lit(False))
    agg = transactions.agg(
        F.count(F.lit(1)).alias("Total_Transactions"),
        F.count_if(flag).alias("Fraud_Count"),
        F.sum(F.when(flag, F.col("Amount"))).alias("_fraud_amount"),
        R.mean_half_up("FraudScore", 4).alias("_avg_score"),
    )
    return agg.select(
        "Total_Transactions",
        "Fraud_Count",
        R.rate_pct(F.col("Fraud_Count"), F.col("Total_Transactions")).alias("Fraud_Rate_Pct"),
        F.when(F.col("Total_Transactions") > 0, F.coalesce(F.col("_fraud_amount"), F.lit(0)))
        .cast("decimal(29,2)")
        .alias("Fraud_Amount"),
        F.col("_avg_score").cast("decimal(8,4)").alias("Avg_FraudScore"),
    )


def fraud_summary(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many loaded transactions are flagged as fraud, their share and their value.

    The fact table holds exactly one row per cleansed transaction with the same
    Amount, FraudScore and IsFraud, so the summary is computed from the
    cleansed transactions without resolving dimension keys first.
    """
    return summarize_fraud(silver_of(spark, source, as_of).transactions)


def executive_kpis(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline KPIs: volume, value, fraud rate, average amount and active customers."""
    tx = silver_of(spark, source, as_of).transactions
    agg = tx.agg(
        *standard_measures(),
        R.mean_half_up("Amount", 2).alias("_avg"),
        F.count_distinct("CustomerID").alias("ActiveCustomers"),
    )
    return with_fraud_rate(agg).select(
        "Transactions",
        "TotalAmount",
        "FraudCount",
        "FraudRatePct",
        F.col("_avg").cast("decimal(19,2)").alias("AvgAmount"),
        "ActiveCustomers",
    )


def revenue_trend(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transaction value and fraud by year, quarter and month."""
    tx = silver_of(spark, source, as_of).transactions
    d = F.col("TransactionDate")
    return measures_by(
        tx, F.year(d).alias("Year"), F.quarter(d).alias("Quarter"), F.month(d).alias("Month")
    )


def spend_breakdown(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value and fraud by spend category, with each category's share of all rows."""
    tx = silver_of(spark, source, as_of).transactions
    by_cat = measures_by(tx, "SpendCategory")
    total = F.sum("Transactions").over(Window.partitionBy())
    # The window runs over at most three category rows.
    return by_cat.withColumn("SharePct", R.rate_pct(F.col("Transactions"), total))


def weekend_trends(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value and fraud on weekends against weekdays, by day of week."""
    tx = silver_of(spark, source, as_of).transactions
    d = F.col("TransactionDate")
    return measures_by(tx, R.is_weekend(d).alias("IsWeekend"), R.day_name(d).alias("WeekDay"))


def risk_gauge(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean fraud score and the share of scored transactions above the fraud threshold."""
    tx = silver_of(spark, source, as_of).transactions
    agg = tx.agg(
        F.count("FraudScore").alias("ScoredTransactions"),
        R.mean_half_up("FraudScore", 4).alias("_avg"),
        F.count_if(F.col("FraudScore") > F.lit(R.FRAUD_SCORE_ABOVE)).alias("_high"),
    )
    return agg.select(
        "ScoredTransactions",
        F.col("_avg").cast("decimal(8,4)").alias("AvgFraudScore"),
        R.rate_pct(F.col("_high"), F.col("ScoredTransactions")).alias("HighScoreSharePct"),
    )


# -- star-schema marts ------------------------------------------------------------

def customer_segments(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transaction value and fraud by customer age group and card tier (null groups kept)."""
    return measures_by(star(silver_of(spark, source, as_of)), "AgeGroup", "CardTier")


def fraud_patterns(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fraud by merchant risk level and payment channel (null groups kept)."""
    return measures_by(star(silver_of(spark, source, as_of)), "RiskLevel", "Channel")


def merchant_performance(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value and fraud per merchant with its name and category."""
    silver = silver_of(spark, source, as_of)
    per_merchant = silver.transactions.groupBy("MerchantID").agg(
        *standard_measures(), R.mean_half_up("Amount", 2).alias("_avg")
    )
    merchants = silver.merchants.select("MerchantID", "MerchantName", "MerchantCategory")
    return with_fraud_rate(per_merchant.join(merchants, "MerchantID", "left")).select(
        "MerchantID",
        "MerchantName",
        "MerchantCategory",
        "Transactions",
        "TotalAmount",
        "FraudCount",
        "FraudRatePct",
        F.col("_avg").cast("decimal(19,2)").alias("AvgAmount"),
    )


def top_customers(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total spend, ties by CustomerID."""
    silver = silver_of(spark, source, as_of)
    per_customer = silver.transactions.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Transactions"), F.sum("Amount").alias("TotalAmount")
    )
    order = [F.col("TotalAmount").desc_nulls_last(), F.col("CustomerID").asc()]
    # A top-n report: the limit is the feature. Spark plans it as a
    # TakeOrderedAndProject, keeping n rows per task instead of sorting all.
    top = per_customer.orderBy(*order).limit(n)
    ranked = top.withColumn("SpendRank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = silver.customers.select("CustomerID", "FullName")
    return ranked.join(names, "CustomerID", "left").select(
        "SpendRank", "CustomerID", "FullName", "Transactions", "TotalAmount"
    )


def high_risk_transactions(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, n: int = 100) -> DataFrame:
    """The ``n`` flagged transactions with the highest fraud scores, for investigation."""
    silver = silver_of(spark, source, as_of)
    flagged = silver.transactions.filter(F.col("IsFraud"))
    order = [F.col("FraudScore").desc_nulls_last(), F.col("Amount").desc_nulls_last(), F.col("TransactionID").asc()]
    top = flagged.orderBy(*order).limit(n)
    merchants = silver.merchants.select("MerchantID", "MerchantName", "RiskLevel")
    ranked = top.withColumn("RiskRank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(merchants, "MerchantID", "left").select(
        "RiskRank", "TransactionID", "TransactionDate", "CustomerID", "MerchantID",
        "MerchantName", "RiskLevel", "Amount", "FraudScore",
    )


def merchant_rank_in_category(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dense rank of merchants by transaction value within their category."""
    silver = silver_of(spark, source, as_of)
    totals = silver.transactions.groupBy("MerchantID").agg(F.sum("Amount").alias("TotalAmount"))
    with_cat = totals.join(silver.merchants.select("MerchantID", "MerchantCategory"), "MerchantID", "left")
    # One row per merchant here, so the category window holds merchants, not transactions.
    w = Window.partitionBy("MerchantCategory").orderBy(F.col("TotalAmount").desc_nulls_last())
    return with_cat.select(
        "MerchantID", "MerchantCategory", "TotalAmount", F.dense_rank().over(w).cast("int").alias("CategoryRank")
    )


def fraud_rollup_cube(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fraud measures for all subsets of (year, channel, merchant segment), with subtotals."""
    silver = silver_of(spark, source, as_of)
    tx = silver.transactions.join(silver.merchants.select("MerchantID", "MerchantSegment"), "MerchantID", "left")
    tx = tx.withColumn("Year", F.year("TransactionDate"))
    cube = tx.cube("Year", "Channel", "MerchantSegment").agg(
        *standard_measures(), F.grouping_id("Year", "Channel", "MerchantSegment").alias("_gid")
    )
    return with_fraud_rate(cube).select(
        "Year", "Channel", "MerchantSegment", F.col("_gid").cast("int").alias("GroupingLevel"),
        "Transactions", "TotalAmount", "FraudCount", "FraudRatePct",
    )


# -- reference SQL ---------------------------------------------------------------------
# The marts stated in DuckDB SQL over the silver relations (see silver.with_silver_sql),
# used by the tests to check the DataFrame versions.

def pct_sql(n: str, d: str) -> str:
    """``n / d x 100`` rounded half up to 2 decimals, in integer arithmetic; null when d is 0."""
    return f"CASE WHEN ({d}) > 0 THEN ((({n}) * 20000 + ({d})) // (2 * ({d}))) / 100.0 END"


_MEASURES = f"""count(*) AS Transactions, sum(Amount) AS TotalAmount,
       count_if(coalesce(IsFraud, false)) AS FraudCount,
       {pct_sql("count_if(coalesce(IsFraud, false))", "count(*)")} AS FraudRatePct"""

_STAR = """(SELECT t.*, c.AgeGroup, k.CardTier, m.MerchantName, m.MerchantCategory, m.RiskLevel, m.MerchantSegment
        FROM silver_transactions t
        LEFT JOIN silver_customers c ON t.CustomerID = c.CustomerID
        LEFT JOIN silver_cards k ON t.CardID = k.CardID
        LEFT JOIN silver_merchants m ON t.MerchantID = m.MerchantID)"""

def avg_half_up_sql(col: str, scale: int, digits: int) -> str:
    """Mean of a decimal column with ``scale`` decimals, rounded half up to ``digits`` decimals, exactly.

    Works in integers: the sum in units of the column's last digit, then a
    half-up integer division, so no double rounding can move a half.
    """
    s = f"CAST(sum({col}) * {10 ** scale} AS HUGEINT)"
    n = f"count({col})"
    up = 10 ** (digits - scale)
    q = f"(CASE WHEN {s} >= 0 THEN ({s} * {2 * up} + {n}) // (2 * {n}) ELSE -((-{s} * {2 * up} + {n}) // (2 * {n})) END)"
    return f"CASE WHEN {n} > 0 THEN CAST({q} AS DECIMAL(38,0)) / {10 ** digits} END"


_AVG_2DP = f"CAST({avg_half_up_sql('Amount', 2, 2)} AS DECIMAL(19,2))"

FRAUD_SUMMARY_SQL = f"""
SELECT count(*) AS Total_Transactions, count_if(coalesce(IsFraud, false)) AS Fraud_Count,
       {pct_sql("count_if(coalesce(IsFraud, false))", "count(*)")} AS Fraud_Rate_Pct,
       CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN IsFraud THEN Amount END), 0) END AS Fraud_Amount,
       CAST({avg_half_up_sql("FraudScore", 2, 4)} AS DECIMAL(8,4)) AS Avg_FraudScore
FROM silver_transactions
"""

EXECUTIVE_KPIS_SQL = f"""
SELECT {_MEASURES}, {_AVG_2DP} AS AvgAmount, count(DISTINCT CustomerID) AS ActiveCustomers
FROM silver_transactions
"""

REVENUE_TREND_SQL = f"""
SELECT year(TransactionDate) AS Year, quarter(TransactionDate) AS Quarter, month(TransactionDate) AS Month, {_MEASURES}
FROM silver_transactions GROUP BY 1, 2, 3
"""

CUSTOMER_SEGMENTS_SQL = f"SELECT AgeGroup, CardTier, {_MEASURES} FROM {_STAR} GROUP BY 1, 2"

FRAUD_PATTERNS_SQL = f"SELECT RiskLevel, Channel, {_MEASURES} FROM {_STAR} GROUP BY 1, 2"

MERCHANT_PERFORMANCE_SQL = f"""
SELECT MerchantID, any_value(MerchantName) AS MerchantName, any_value(MerchantCategory) AS MerchantCategory,
       {_MEASURES}, {_AVG_2DP} AS AvgAmount
FROM {_STAR} GROUP BY 1
"""

SPEND_BREAKDOWN_SQL = f"""
SELECT SpendCategory, {_MEASURES},
       {pct_sql("count(*)", "(SELECT count(*) FROM silver_transactions)")} AS SharePct
FROM silver_transactions GROUP BY 1
"""

WEEKEND_TRENDS_SQL = f"""
SELECT dayofweek(TransactionDate) IN (0, 6) AS IsWeekend, dayname(TransactionDate) AS WeekDay, {_MEASURES}
FROM silver_transactions GROUP BY 1, 2
"""

RISK_GAUGE_SQL = f"""
SELECT count(FraudScore) AS ScoredTransactions,
       CAST({avg_half_up_sql("FraudScore", 2, 4)} AS DECIMAL(8,4)) AS AvgFraudScore,
       {pct_sql("count_if(FraudScore > 0.80)", "count(FraudScore)")} AS HighScoreSharePct
FROM silver_transactions
"""

TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY t.TotalAmount DESC, t.CustomerID) AS SpendRank, t.CustomerID, c.FullName,
       t.Transactions, t.TotalAmount
FROM (SELECT CustomerID, count(*) AS Transactions, sum(Amount) AS TotalAmount
      FROM silver_transactions GROUP BY 1 ORDER BY TotalAmount DESC, CustomerID LIMIT 10) t
LEFT JOIN silver_customers c ON t.CustomerID = c.CustomerID
"""

HIGH_RISK_TRANSACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY FraudScore DESC NULLS LAST, Amount DESC, TransactionID) AS RiskRank,
       TransactionID, TransactionDate, CustomerID, MerchantID, MerchantName, RiskLevel, Amount, FraudScore
FROM {_STAR} WHERE IsFraud
ORDER BY FraudScore DESC NULLS LAST, Amount DESC, TransactionID LIMIT 100
"""

MERCHANT_RANK_IN_CATEGORY_SQL = f"""
SELECT MerchantID, MerchantCategory, TotalAmount,
       dense_rank() OVER (PARTITION BY MerchantCategory ORDER BY TotalAmount DESC) AS CategoryRank
FROM (SELECT MerchantID, any_value(MerchantCategory) AS MerchantCategory, sum(Amount) AS TotalAmount
      FROM {_STAR} GROUP BY 1)
"""

FRAUD_ROLLUP_CUBE_SQL = f"""
SELECT year(TransactionDate) AS Year, Channel, MerchantSegment,
       grouping(year(TransactionDate), Channel, MerchantSegment) AS GroupingLevel, {_MEASURES}
FROM {_STAR} GROUP BY CUBE (year(TransactionDate), Channel, MerchantSegment)
"""
