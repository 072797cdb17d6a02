"""Silver layer: typed, de-duplicated, enriched tables built from the raw feeds.

Each builder is a pure DataFrame transform. The step order is fixed: rows with
a null key are dropped, one survivor per key is kept (latest export first),
values are parsed and normalised, and only then are the value filters applied,
so a bad survivor removes its key rather than letting an older row through.

``as_of`` may be a date or a Column. ``batch_cols`` adds columns to the
de-duplication key; with a per-row ``as_of`` this cleanses many export days in
one pass, each day as its own batch (used by the Type 2 replay).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart import DEFAULT_AS_OF
from cardmart.functions import parse_date, parse_money, parse_score, title_case, trim_lower, trim_upper
from cardmart.functions import rules as R
from cardmart.functions.parsing import as_date_col
from cardmart.operators.cleanse import keep_survivor, require_not_null
from cardmart.sources.feeds import Feeds
from cardmart.plans.batches import batch_windows, with_export_day
from cardmart.sources.tables import Warehouse, empty_frame, fresh_run_root

CUSTOMER_COLUMNS = [
    "CustomerID", "FullName", "Gender", "City", "Country", "Email", "DateOfBirth", "LoadDate",
    "Age", "AgeGroup", "IsValidEmail",
]
CARD_COLUMNS = [
    "CardID", "CustomerID", "CardType", "CardStatus", "CreditLimit", "ExpiryDate", "LoadDate",
    "CardTier", "IsExpired", "AvailableCredit",
]
MERCHANT_COLUMNS = [
    "MerchantID", "MerchantName", "MerchantCategory", "City", "Country", "RiskLevel", "LoadDate",
    "IsHighRisk", "MerchantSegment",
]
TRANSACTION_COLUMNS = [
    "TransactionID", "CustomerID", "CardID", "MerchantID", "Amount", "FraudScore", "Currency", "Channel",
    "TransactionDate", "TransactionType", "SourceFileName", "LoadDate", "IsFraud", "SpendCategory",
    "HighValueIndicator", "TransactionHour", "DayName",
]
DATE_COLUMNS = ["DateKey", "FullDate", "Day", "Month", "Year", "Quarter", "WeekDay", "IsWeekend"]

TRANSACTION_KEYS = ["TransactionID", "CustomerID", "CardID", "MerchantID"]

SILVER_TABLES = {
    "customers": "silver.customers",
    "cards": "silver.cards",
    "merchants": "silver.merchants",
    "transactions": "silver.transactions",
    "dates": "silver.dates",
}


# -- per-entity steps ---------------------------------------------------------

def customer_values(df: DataFrame, as_of) -> DataFrame:
    """Normalise and enrich de-duplicated customer rows (no rows removed)."""
    as_of = as_date_col(as_of)
    typed = df.withColumns(
        {
            "FullName": title_case("FullName"),
            "City": title_case("City"),
            "Country": title_case("Country"),
            "Gender": trim_upper("Gender"),
            "Email": trim_lower("Email"),
            "DateOfBirth": parse_date("DateOfBirth"),
        }
    )
    typed = typed.withColumn("Age", R.age("DateOfBirth", as_of))
    return typed.withColumns({"AgeGroup": R.age_group("Age"), "IsValidEmail": R.is_valid_email("Email")})


def customer_filter(df: DataFrame) -> DataFrame:
    return df.filter(F.col("Age").between(18, 100) & F.col("FullName").isNotNull())


def card_values(df: DataFrame, as_of) -> DataFrame:
    as_of = as_date_col(as_of)
    typed = df.withColumns(
        {
            "CardType": trim_upper("CardType"),
            "CardStatus": trim_upper("CardStatus"),
            "CreditLimit": parse_money("CreditLimit"),
            "ExpiryDate": parse_date("ExpiryDate"),
        }
    )
    return typed.withColumns(
        {
            "CardTier": R.card_tier("CreditLimit"),
            "IsExpired": R.is_expired("ExpiryDate", as_of),
            "AvailableCredit": R.available_credit("CreditLimit"),
        }
    )


def card_filter(df: DataFrame) -> DataFrame:
    return df.filter(F.col("CreditLimit") > 0)


def merchant_values(df: DataFrame) -> DataFrame:
    typed = df.withColumns(
        {
            "MerchantName": title_case("MerchantName"),
            "City": title_case("City"),
            "Country": title_case("Country"),
            "MerchantCategory": trim_upper("MerchantCategory"),
            "RiskLevel": trim_upper("RiskLevel"),
        }
    )
    return typed.withColumns(
        {"IsHighRisk": R.is_high_risk("RiskLevel"), "MerchantSegment": R.merchant_segment("MerchantCategory")}
    )


def transaction_values(df: DataFrame) -> DataFrame:
    """Parse and derive transaction columns of de-duplicated rows (no rows removed)."""
    typed = df.withColumns(
        {
            "Amount": parse_money("Amount", absolute=True),
            "FraudScore": parse_score("FraudScore"),
            "Currency": trim_upper("Currency"),
            "Channel": trim_upper("Channel"),
            "TransactionDate": parse_date("TransactionDate"),
        }
    )
    return typed.withColumns(
        {
            "IsFraud": R.is_fraud("Amount", "FraudScore"),
            "SpendCategory": R.spend_category("Amount"),
            "HighValueIndicator": R.is_high_value("Amount"),
            "TransactionHour": R.transaction_hour("TransactionDate"),
            "DayName": R.day_name("TransactionDate"),
        }
    )


def amount_passes() -> F.Column:
    return F.coalesce(F.col("Amount") > 0, F.lit(False))


def date_passes(as_of) -> F.Column:
    return F.coalesce(F.col("TransactionDate") <= as_date_col(as_of), F.lit(False))


# -- builders -------------------------------------------------------------------

def build_silver_customers(df: DataFrame, as_of=DEFAULT_AS_OF, batch_cols: Sequence[str] = ()) -> DataFrame:
    deduped = keep_survivor(require_not_null(df, ["CustomerID"]), ["CustomerID", *batch_cols])
    return customer_filter(customer_values(deduped, as_of)).select(*CUSTOMER_COLUMNS, *batch_cols)


def build_silver_cards(df: DataFrame, as_of=DEFAULT_AS_OF, batch_cols: Sequence[str] = ()) -> DataFrame:
    deduped = keep_survivor(require_not_null(df, ["CardID", "CustomerID"]), ["CardID", *batch_cols])
    return card_filter(card_values(deduped, as_of)).select(*CARD_COLUMNS, *batch_cols)


def build_silver_merchants(df: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    deduped = keep_survivor(require_not_null(df, ["MerchantID"]), ["MerchantID", *batch_cols])
    return merchant_values(deduped).select(*MERCHANT_COLUMNS, *batch_cols)


def build_silver_transactions(
    df: DataFrame,
    as_of=DEFAULT_AS_OF,
    batch_cols: Sequence[str] = (),
    latest: bool = True,
) -> DataFrame:
    """Cleansed transactions; ``latest=False`` keeps the first arrival of each ID instead.

    Rows are sorted by ``batch_cols`` before the ID: those of one export day
    repeat each other's dates and file names, so side by side they shuffle and
    store in far fewer bytes.
    """
    deduped = keep_survivor(require_not_null(df, TRANSACTION_KEYS), [*batch_cols, "TransactionID"], latest=latest)
    parsed = transaction_values(deduped)
    return parsed.filter(amount_passes() & date_passes(as_of)).select(*TRANSACTION_COLUMNS, *batch_cols)


def build_silver_dates(transactions: DataFrame) -> DataFrame:
    """One calendar row per distinct transaction date that occurs."""
    d = F.col("FullDate")
    return (
        transactions.select(F.col("TransactionDate").alias("FullDate"))
        .filter(d.isNotNull())
        .distinct()
        .select(
            R.date_key(d).alias("DateKey"),
            d,
            F.dayofmonth(d).alias("Day"),
            F.month(d).alias("Month"),
            F.year(d).alias("Year"),
            F.quarter(d).alias("Quarter"),
            R.day_name(d).alias("WeekDay"),
            R.is_weekend(d).alias("IsWeekend"),
        )
    )


class Silver:
    """The five silver tables of one set of feeds at one as-of date (lazy)."""

    def __init__(self, feeds: Feeds, as_of=DEFAULT_AS_OF):
        self.feeds = feeds
        self.as_of = as_of

    @property
    def customers(self) -> DataFrame:
        return build_silver_customers(self.feeds.customers, self.as_of)

    @property
    def cards(self) -> DataFrame:
        return build_silver_cards(self.feeds.cards, self.as_of)

    @property
    def merchants(self) -> DataFrame:
        return build_silver_merchants(self.feeds.merchants)

    @property
    def transactions(self) -> DataFrame:
        return build_silver_transactions(self.feeds.payments, self.as_of)

    @property
    def dates(self) -> DataFrame:
        return build_silver_dates(self.transactions)

    def table(self, entity: str) -> DataFrame:
        return getattr(self, entity)


class StoredSilver:
    """The silver tables as stored in a warehouse, with the same interface as :class:`Silver`."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def table(self, entity: str) -> DataFrame:
        return self.wh.read(SILVER_TABLES[entity])

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def cards(self) -> DataFrame:
        return self.table("cards")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def dates(self) -> DataFrame:
        return self.table("dates")


# -- jobs -----------------------------------------------------------------------

def _write_silver(spark: SparkSession, df: DataFrame, entity: str, warehouse: str | None) -> DataFrame:
    """Overwrite one silver table and return it as stored."""
    wh = Warehouse(spark, warehouse)
    wh.overwrite(df, SILVER_TABLES[entity])
    return wh.read(SILVER_TABLES[entity])


def silver_customers(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Cleanse the customer feed into silver.customers: one typed, enriched row per customer."""
    return _write_silver(spark, Silver(Feeds(spark, feed_dir), as_of).customers, "customers", warehouse)


def silver_cards(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Cleanse the card feed into silver.cards with tier, expiry flag and available credit."""
    return _write_silver(spark, Silver(Feeds(spark, feed_dir), as_of).cards, "cards", warehouse)


def silver_merchants(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Cleanse the merchant feed into silver.merchants with risk flag and segment."""
    return _write_silver(spark, Silver(Feeds(spark, feed_dir)).merchants, "merchants", warehouse)


def silver_transactions(
    spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Cleanse the payment feed into silver.transactions with fraud, spend and calendar flags."""
    return _write_silver(spark, Silver(Feeds(spark, feed_dir), as_of).transactions, "transactions", warehouse)


def silver_dates(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Build silver.dates, the calendar of dates on which cleansed transactions occurred."""
    return _write_silver(spark, Silver(Feeds(spark, feed_dir), as_of).dates, "dates", warehouse)


# -- reference SQL -----------------------------------------------------------------
# The same silver tables stated in DuckDB SQL over the raw feed tables, used by
# the tests to check the DataFrame builders. ``{as_of}`` is a 'yyyy-MM-dd' date.

_TITLE_CASE = "array_to_string(list_transform(string_split(lower(trim({c})), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"
_STRICT_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _title(c: str) -> str:
    return _TITLE_CASE.format(c=c)


def _strict_date(c: str) -> str:
    return _STRICT_DATE.format(c=c)


def _tie_order(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


SILVER_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN Age < 25 THEN 'Youth' WHEN Age <= 45 THEN 'Adult' ELSE 'Senior' END AS AgeGroup,
         contains(Email, '@') AS IsValidEmail
  FROM (
    SELECT CustomerID, FullName, Gender, City, Country, Email, DateOfBirth, LoadDate,
           CAST(year(DATE '{{as_of}}') - year(DateOfBirth) AS INTEGER) AS Age
    FROM (
      SELECT CustomerID, {_title('FullName')} AS FullName, upper(trim(Gender)) AS Gender,
             {_title('City')} AS City, {_title('Country')} AS Country, lower(trim(Email)) AS Email,
             {_strict_date('DateOfBirth')} AS DateOfBirth, LoadDate
      FROM (SELECT * FROM cardholders WHERE CustomerID IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY LoadDate DESC,
              {_tie_order(['FullName', 'Gender', 'City', 'Country', 'Email', 'DateOfBirth'])}) = 1)
    )
  )
) WHERE Age BETWEEN 18 AND 100 AND FullName IS NOT NULL
"""

SILVER_CARDS_SQL = f"""
SELECT *,
       CASE WHEN CreditLimit >= 100000 THEN 'Platinum' WHEN CreditLimit >= 50000 THEN 'Gold' ELSE 'Silver' END AS CardTier,
       ExpiryDate < DATE '{{as_of}}' AS IsExpired,
       CAST(CreditLimit * 0.8 AS DECIMAL(18,2)) AS AvailableCredit
FROM (
  SELECT CardID, CustomerID, upper(trim(CardType)) AS CardType, upper(trim(CardStatus)) AS CardStatus,
         TRY_CAST(replace(CreditLimit, ',', '') AS DECIMAL(18,2)) AS CreditLimit,
         {_strict_date('ExpiryDate')} AS ExpiryDate, LoadDate
  FROM (SELECT * FROM cards WHERE CardID IS NOT NULL AND CustomerID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY CardID ORDER BY LoadDate DESC,
          {_tie_order(['CustomerID', 'CardType', 'CardStatus', 'CreditLimit', 'ExpiryDate'])}) = 1)
) WHERE CreditLimit > 0
"""

SILVER_MERCHANTS_SQL = f"""
SELECT *, RiskLevel = 'HIGH' AS IsHighRisk,
       CASE WHEN MerchantCategory = 'TRAVEL' THEN 'Premium' WHEN MerchantCategory = 'GAMBLING' THEN 'Risky'
            ELSE 'Standard' END AS MerchantSegment
FROM (
  SELECT MerchantID, {_title('MerchantName')} AS MerchantName, upper(trim(MerchantCategory)) AS MerchantCategory,
         {_title('City')} AS City, {_title('Country')} AS Country, upper(trim(RiskLevel)) AS RiskLevel, LoadDate
  FROM (SELECT * FROM merchants WHERE MerchantID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY MerchantID ORDER BY LoadDate DESC,
          {_tie_order(['MerchantName', 'MerchantCategory', 'City', 'Country', 'RiskLevel'])}) = 1)
)
"""

TRANSACTION_SURVIVORS_SQL = f"""
SELECT *,
       (Amount > 10000 OR FraudScore > 0.80) AS IsFraud,
       CASE WHEN Amount < 100 THEN 'Low Spend' WHEN Amount <= 500 THEN 'Medium Spend' ELSE 'High Spend' END AS SpendCategory,
       Amount >= 5000 AS HighValueIndicator,
       0 AS TransactionHour,
       dayname(TransactionDate) AS DayName
FROM (
  SELECT TransactionID, CustomerID, CardID, MerchantID,
         abs(TRY_CAST(replace(Amount, ',', '') AS DECIMAL(18,2))) AS Amount,
         TRY_CAST(FraudScore AS DECIMAL(5,2)) AS FraudScore,
         upper(trim(Currency)) AS Currency, upper(trim(Channel)) AS Channel,
         {_strict_date('TransactionDate')} AS TransactionDate, TransactionType, SourceFileName, LoadDate
  FROM (SELECT * FROM card_payments
        WHERE TransactionID IS NOT NULL AND CustomerID IS NOT NULL AND CardID IS NOT NULL AND MerchantID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY LoadDate DESC,
          {_tie_order(['CustomerID', 'CardID', 'MerchantID', 'Amount', 'FraudScore', 'Currency', 'Channel',
                       'TransactionDate', 'TransactionType', 'SourceFileName'])}) = 1)
)
"""

SILVER_TRANSACTIONS_SQL = """
SELECT * FROM transaction_survivors WHERE Amount > 0 AND TransactionDate <= DATE '{as_of}'
"""

SILVER_DATES_SQL = """
SELECT CAST(strftime(FullDate, '%Y%m%d') AS INTEGER) AS DateKey, FullDate,
       CAST(day(FullDate) AS INTEGER) AS Day, CAST(month(FullDate) AS INTEGER) AS Month,
       CAST(year(FullDate) AS INTEGER) AS Year, CAST(quarter(FullDate) AS INTEGER) AS Quarter,
       dayname(FullDate) AS WeekDay, dayofweek(FullDate) IN (0, 6) AS IsWeekend
FROM (SELECT DISTINCT TransactionDate AS FullDate FROM silver_transactions WHERE TransactionDate IS NOT NULL)
"""


def silver_transactions_sql(source: str, as_of: str) -> str:
    """The silver transactions statement over another payment relation (e.g. a filtered feed)."""
    survivors = TRANSACTION_SURVIVORS_SQL.replace("FROM card_payments", f"FROM {source}")
    return f"SELECT * FROM ({survivors}) WHERE Amount > 0 AND TransactionDate <= DATE '{as_of}'"


def with_silver_sql(body: str, as_of: str = DEFAULT_AS_OF) -> str:
    """Prefix a query over the silver relations with their definitions as CTEs."""
    ctes = {
        "silver_customers": SILVER_CUSTOMERS_SQL,
        "silver_cards": SILVER_CARDS_SQL,
        "silver_merchants": SILVER_MERCHANTS_SQL,
        "transaction_survivors": TRANSACTION_SURVIVORS_SQL,
        "silver_transactions": SILVER_TRANSACTIONS_SQL,
    }
    parts = [f"{name} AS ({sql.replace('{as_of}', str(as_of))})" for name, sql in ctes.items()]
    parts.append(f"silver_dates AS ({SILVER_DATES_SQL})")
    return "WITH " + ",\n".join(parts) + "\n" + body


# -- incremental maintenance ---------------------------------------------------------

#: Up to this many TransactionIDs, some 40 MB, are sent to a large table instead of shuffling it.
BROADCAST_IDS = 1_000_000
UPSERT_TABLE = "silver.transactions"
UPSERT_BUCKETS = "silver.transactions_buckets"
UPSERT_CHANGES = "silver.transactions_changes"
UPSERT_LOG = "silver.transactions_merge_log"
UPSERT_LOG_SCHEMA = T.StructType(
    [T.StructField("Version", T.IntegerType()), T.StructField("ThroughDay", T.DateType()),
     T.StructField("Buckets", T.ArrayType(T.IntegerType()))]
)


def latest_changes(day_rows: DataFrame) -> DataFrame:
    """One raw row per TransactionID of some export days (feed rows with their ``_day``).

    The latest day's rows win, and among them the survivor rule picks one. A
    day is the start of its rows' load times, so the latest of these decides both.
    """
    return keep_survivor(require_not_null(day_rows, TRANSACTION_KEYS), ["TransactionID"])


def merge_changes(state: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver transactions after ``changes``: one passing the value filters inserts or replaces its key's row, one failing them deletes it."""
    keep = transaction_values(changes).filter(amount_passes() & date_passes(as_of)).select(*TRANSACTION_COLUMNS)
    # The state is large and few of its rows are sent again, so these go to it instead of shuffling it.
    resent = state.select("TransactionID").join(changes.select("TransactionID"), "TransactionID", "left_semi")
    untouched = state.join(F.broadcast(resent) if resent.count() <= BROADCAST_IDS else resent, "TransactionID", "left_anti")
    return untouched.select(*TRANSACTION_COLUMNS).unionByName(keep)


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("TransactionID"), F.lit(buckets)).cast("int")


def bucket_rows(wh: Warehouse, versions: Sequence[int], schema: T.StructType) -> DataFrame:
    """The stored rows, each bucket as written by the merge that ``versions`` names for it; other folders aren't read."""
    parts = [T.StructField("v", T.IntegerType()), T.StructField("Bucket", T.IntegerType())]
    stored = wh.spark.read.schema(T.StructType([*schema.fields, *parts])).parquet(wh.location(UPSERT_BUCKETS))
    return stored.filter(F.col("v") == F.get(F.array(*map(F.lit, versions)), F.col("Bucket")))


def silver_transactions_upsert(
    spark: SparkSession,
    feed_dir: str,
    as_of=DEFAULT_AS_OF,
    days_per_batch: int = 366,
    warehouse: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Maintain silver transactions by merging each batch of export days by TransactionID.

    The table is stored in ``buckets`` by TransactionID. A merge reads and
    rewrites only the buckets that its changes fall into, then records in a log
    the last merged day and which merge holds each bucket. The table's name is
    a view that follows the log, so a merge shows as a whole or not at all. A
    rerun skips the days already merged. The first run fixes the number of
    buckets. Without a ``warehouse`` the job starts in a new run folder, i.e.
    from an empty table.
    """
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "silver_upsert"))
    payments = Feeds(spark, feed_dir).payments
    feed = with_export_day(payments)
    schema = build_silver_transactions(feed, as_of).schema
    bounds = feed.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    last = wh.read_or_empty(UPSERT_LOG, UPSERT_LOG_SCHEMA).orderBy(F.col("Version").desc()).first()
    version, versions = (last["Version"], list(last["Buckets"])) if last else (0, [0] * buckets)
    bucket = bucket_of(len(versions))
    start = last["ThroughDay"] + dt.timedelta(days=1) if last else bounds["lo"]
    for lo, hi in batch_windows(start, bounds["hi"], days_per_batch) if bounds["hi"] else []:
        rows = with_export_day(payments, lo, hi)
        before = bucket_rows(wh, versions, schema) if version else empty_frame(spark, schema).withColumn("Bucket", bucket)
        version += 1
        changes, _ = wh.publish_snapshot(latest_changes(rows), UPSERT_CHANGES, version, register=False)
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        merged = merge_changes(before.filter(F.col("Bucket").isin(touched)), changes, as_of).withColumn("Bucket", bucket)
        path = wh.snapshot_location(UPSERT_BUCKETS, version)
        merged.hint("rebalance", "Bucket").write.partitionBy("Bucket").mode("overwrite").parquet(path)
        versions = [version if b in set(touched) else v for b, v in enumerate(versions)]
        if not bucket_rows(wh, versions, schema).isEmpty():
            wh.register_batches(UPSERT_BUCKETS)
        wh.append(spark.createDataFrame([(version, hi, versions)], UPSERT_LOG_SCHEMA), UPSERT_LOG)
    if not version:
        return empty_frame(spark, schema)
    if spark.catalog.tableExists(UPSERT_BUCKETS):
        newest = f"(SELECT max_by(Buckets, Version) FROM {UPSERT_LOG})"
        wh.define_view(UPSERT_TABLE, f"SELECT {', '.join(TRANSACTION_COLUMNS)} FROM {UPSERT_BUCKETS} WHERE v = get({newest}, Bucket)")
    return bucket_rows(wh, versions, schema).select(*TRANSACTION_COLUMNS)
