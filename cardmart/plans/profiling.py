"""Profiling reports over the raw feeds: how values parse, which keys repeat, what cleansing removes.

All reports are aggregations that Spark combines map-side before shuffling
(distinct values, per-key counts), so a hot key or a very common raw value is
reduced per task before it reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import parse_date, parse_money, parse_score, title_case, trim_upper
from cardmart.operators.cleanse import first_null_column, keep_survivor, require_not_null
from cardmart.plans import silver as S
from cardmart.sources.feeds import FEED_COLUMNS, FEED_KEYS, PAYMENT_COLUMNS, Feeds
from cardmart.sources.tables import Warehouse

QUARANTINE_TABLE = "bronze.transactions_quarantine"


def _distinct_texts(df: DataFrame, col: str, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("Source"), F.col(col).alias("RawText")).filter(F.col("RawText").isNotNull()).distinct()


def repeated_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Natural keys occurring more than once in each raw feed, with their count of distinct whole rows."""
    feeds = Feeds(spark, feed_dir)
    out = None
    for feed, key in FEED_KEYS.items():
        df = feeds.table(feed).filter(F.col(key).isNotNull())
        # First collapse identical rows (grouping by every column), then count per key.
        whole_rows = df.groupBy(*FEED_COLUMNS[feed]).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole_rows.groupBy(key).agg(
            F.sum("_n").cast("long").alias("Rows"), F.count(F.lit(1)).alias("DistinctRows")
        )
        part = per_key.filter("Rows > 1").select(
            F.lit(feed).alias("FeedTable"), F.col(key).alias("KeyValue"), "Rows", "DistinctRows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def rejected_payments(payments: DataFrame) -> DataFrame:
    """Payment rows lacking a required key, unchanged, with the first missing key as the reason."""
    reason = first_null_column(S.TRANSACTION_KEYS)
    return payments.withColumn("RejectReason", reason).filter(F.col("RejectReason").isNotNull()).select(
        *PAYMENT_COLUMNS, "RejectReason"
    )


def reject_null_keys(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine payment rows that lack a required key, with the reason, in the quarantine table."""
    rejected = rejected_payments(Feeds(spark, feed_dir).payments)
    Warehouse(spark, warehouse).overwrite(rejected, QUARANTINE_TABLE)
    return rejected


def dedup_by_latest_extract(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One raw row per transaction, preferring the latest export, with the number of copies seen."""
    payments = Feeds(spark, feed_dir).payments.filter(F.col("TransactionID").isNotNull())
    return keep_survivor(payments, ["TransactionID"], copies_col="Copies").select(*PAYMENT_COLUMNS, "Copies")


def normalize_text_fields(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How each distinct raw merchant text is normalised for name, place, category and risk."""
    merchants = Feeds(spark, feed_dir).merchants
    rules = {
        "MerchantName": title_case,
        "City": title_case,
        "Country": title_case,
        "MerchantCategory": trim_upper,
        "RiskLevel": trim_upper,
    }
    out = None
    for field, rule in rules.items():
        raw = merchants.select(F.col(field).alias("RawValue")).filter(F.col("RawValue").isNotNull()).distinct()
        part = raw.select(F.lit(field).alias("Field"), "RawValue", rule(F.col("RawValue")).alias("CleanValue"))
        out = part if out is None else out.unionByName(part)
    return out


def parse_money_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How every distinct raw money text reads as a two-decimal amount (sign kept) and its absolute value."""
    feeds = Feeds(spark, feed_dir)
    texts = _distinct_texts(feeds.payments, "Amount", "Amount").unionByName(
        _distinct_texts(feeds.cards, "CreditLimit", "CreditLimit")
    )
    value = parse_money("RawText")
    return texts.select("Source", "RawText", value.alias("Value"), F.abs(value).alias("AbsValue"))


def parse_fraud_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How every distinct raw fraud score reads, and whether it lies between 0 and 1."""
    texts = Feeds(spark, feed_dir).payments.select(F.col("FraudScore").alias("RawText")).filter(
        F.col("RawText").isNotNull()
    ).distinct()
    score = parse_score("RawText")
    return texts.select("RawText", score.alias("Score"), score.between(0, 1).alias("InRange"))


def parse_feed_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How every distinct raw date text reads under the strict year-month-day layout."""
    feeds = Feeds(spark, feed_dir)
    texts = (
        _distinct_texts(feeds.payments, "TransactionDate", "TransactionDate")
        .unionByName(_distinct_texts(feeds.cards, "ExpiryDate", "ExpiryDate"))
        .unionByName(_distinct_texts(feeds.customers, "DateOfBirth", "DateOfBirth"))
    )
    return texts.select("Source", "RawText", parse_date("RawText").alias("Value"))


def conflicting_duplicate_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transactions re-sent with different raw amounts or scores, with when the versions arrived."""
    payments = Feeds(spark, feed_dir).payments.filter(F.col("TransactionID").isNotNull())
    pairs = payments.groupBy("TransactionID", "Amount", "FraudScore").agg(
        F.count(F.lit(1)).alias("_n"), F.min("LoadDate").alias("_first"), F.max("LoadDate").alias("_last")
    )
    per_tx = pairs.groupBy("TransactionID").agg(
        F.sum("_n").cast("long").alias("Rows"),
        F.count(F.lit(1)).alias("DistinctPairs"),
        F.min("_first").alias("FirstLoadDate"),
        F.max("_last").alias("LastLoadDate"),
    )
    return per_tx.filter("DistinctPairs > 1")


CLEANSING_STEPS = ["null_key", "duplicate", "amount", "date", "kept"]


def cleansing_steps(payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows removed at each cleansing step of the transaction feed, and rows kept.

    Every raw row is counted once: rows with a null key, then non-survivors
    of their TransactionID, then survivors failing the amount filter, then
    the date filter. The duplicate count is the keyed rows minus the
    survivors, expressed as signed row weights so one aggregation yields all
    five figures without any window over a key's rows.
    """
    null_key = None
    for k in S.TRANSACTION_KEYS:
        null_key = F.col(k).isNull() if null_key is None else null_key | F.col(k).isNull()
    raw = payments.select(F.when(null_key, "null_key").otherwise("duplicate").alias("Step"), F.lit(1).alias("_w"))
    survivors = S.transaction_values(keep_survivor(require_not_null(payments, S.TRANSACTION_KEYS), ["TransactionID"]))
    fate: Column = (
        F.when(~S.amount_passes(), "amount").when(~S.date_passes(as_of), "date").otherwise("kept")
    )
    outcome = survivors.select(
        F.explode(F.array(F.struct(F.lit("duplicate").alias("Step"), F.lit(-1).alias("_w")),
                          F.struct(fate.alias("Step"), F.lit(1).alias("_w")))).alias("e")
    ).select("e.Step", "e._w")
    counts = raw.unionByName(outcome).groupBy("Step").agg(F.sum("_w").cast("long").alias("Rows"))
    steps = payments.sparkSession.createDataFrame([(s, i) for i, s in enumerate(CLEANSING_STEPS)], "Step string, _o int")
    return steps.join(counts, "Step", "left").select("Step", F.coalesce("Rows", F.lit(0)).alias("Rows"))


def cleansing_reject_report(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payment rows removed at each cleansing step, so every raw row is accounted for."""
    return cleansing_steps(Feeds(spark, feed_dir).payments, as_of)



# -- reference SQL ---------------------------------------------------------------------
# DuckDB statements over the raw feeds, used by the tests to check the DataFrame versions.

_FEED_KEY_COLUMNS = {
    "cardholders": ("CustomerID", ["CustomerID", "FullName", "Gender", "City", "Country", "Email", "DateOfBirth", "LoadDate"]),
    "cards": ("CardID", ["CardID", "CustomerID", "CardType", "CardStatus", "CreditLimit", "ExpiryDate", "LoadDate"]),
    "merchants": ("MerchantID", ["MerchantID", "MerchantName", "MerchantCategory", "City", "Country", "RiskLevel", "LoadDate"]),
    "card_payments": ("TransactionID", PAYMENT_COLUMNS),
}

REPEATED_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS FeedTable, {key} AS KeyValue, sum(n) AS Rows, count(*) AS DistinctRows
FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {feed} WHERE {key} IS NOT NULL GROUP BY {', '.join(cols)})
GROUP BY 2 HAVING sum(n) > 1"""
    for feed, (key, cols) in _FEED_KEY_COLUMNS.items()
)

REJECT_NULL_KEYS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN TransactionID IS NULL THEN 'TransactionID' WHEN CustomerID IS NULL THEN 'CustomerID'
                 WHEN CardID IS NULL THEN 'CardID' WHEN MerchantID IS NULL THEN 'MerchantID' END AS RejectReason
  FROM card_payments)
WHERE RejectReason IS NOT NULL
"""

DEDUP_BY_LATEST_EXTRACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY TransactionID) AS Copies,
         row_number() OVER (PARTITION BY TransactionID ORDER BY LoadDate DESC, CustomerID NULLS FIRST,
           CardID NULLS FIRST, MerchantID NULLS FIRST, Amount NULLS FIRST, FraudScore NULLS FIRST,
           Currency NULLS FIRST, Channel NULLS FIRST, TransactionDate NULLS FIRST, TransactionType NULLS FIRST,
           SourceFileName NULLS FIRST) AS rn
  FROM card_payments WHERE TransactionID IS NOT NULL)
WHERE rn = 1
"""

_TITLE = "array_to_string(list_transform(string_split(lower(trim(RawValue)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"

NORMALIZE_TEXT_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{field}' AS Field, RawValue, {rule} AS CleanValue "
    f"FROM (SELECT DISTINCT {field} AS RawValue FROM merchants WHERE {field} IS NOT NULL)"
    for field, rule in [
        ("MerchantName", _TITLE), ("City", _TITLE), ("Country", _TITLE),
        ("MerchantCategory", "upper(trim(RawValue))"), ("RiskLevel", "upper(trim(RawValue))"),
    ]
)

PARSE_MONEY_VALUES_SQL = """
SELECT Source, RawText, TRY_CAST(replace(RawText, ',', '') AS DECIMAL(18,2)) AS Value,
       abs(TRY_CAST(replace(RawText, ',', '') AS DECIMAL(18,2))) AS AbsValue
FROM (SELECT DISTINCT 'Amount' AS Source, Amount AS RawText FROM card_payments WHERE Amount IS NOT NULL
      UNION SELECT DISTINCT 'CreditLimit', CreditLimit FROM cards WHERE CreditLimit IS NOT NULL)
"""

PARSE_FRAUD_SCORES_SQL = """
SELECT RawText, TRY_CAST(RawText AS DECIMAL(5,2)) AS Score, TRY_CAST(RawText AS DECIMAL(5,2)) BETWEEN 0 AND 1 AS InRange
FROM (SELECT DISTINCT FraudScore AS RawText FROM card_payments WHERE FraudScore IS NOT NULL)
"""

PARSE_FEED_DATES_SQL = """
SELECT Source, RawText,
       CASE WHEN regexp_full_match(RawText, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(RawText AS DATE) END AS Value
FROM (SELECT DISTINCT 'TransactionDate' AS Source, TransactionDate AS RawText FROM card_payments WHERE TransactionDate IS NOT NULL
      UNION SELECT DISTINCT 'ExpiryDate', ExpiryDate FROM cards WHERE ExpiryDate IS NOT NULL
      UNION SELECT DISTINCT 'DateOfBirth', DateOfBirth FROM cardholders WHERE DateOfBirth IS NOT NULL)
"""

CONFLICTING_DUPLICATE_TRANSACTIONS_SQL = """
SELECT TransactionID, sum(n) AS Rows, count(*) AS DistinctPairs, min(f) AS FirstLoadDate, max(l) AS LastLoadDate
FROM (SELECT TransactionID, Amount, FraudScore, count(*) AS n, min(LoadDate) AS f, max(LoadDate) AS l
      FROM card_payments WHERE TransactionID IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1 HAVING count(*) > 1
"""

CLEANSING_REJECT_REPORT_SQL = """
SELECT 'null_key' AS Step, count(*) AS Rows FROM card_payments
  WHERE TransactionID IS NULL OR CustomerID IS NULL OR CardID IS NULL OR MerchantID IS NULL
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM card_payments WHERE TransactionID IS NOT NULL AND CustomerID IS NOT NULL
  AND CardID IS NOT NULL AND MerchantID IS NOT NULL) - (SELECT count(*) FROM transaction_survivors)
UNION ALL SELECT 'amount', count(*) FROM transaction_survivors WHERE NOT coalesce(Amount > 0, false)
UNION ALL SELECT 'date', count(*) FROM transaction_survivors
  WHERE coalesce(Amount > 0, false) AND NOT coalesce(TransactionDate <= DATE '2026-01-31', false)
UNION ALL SELECT 'kept', count(*) FROM silver_transactions
"""
