"""Gold layer: Type 2 dimensions, the date dimension and the insert-only fact.

A load runs in *batches*. Each batch covers one or more export days and is
applied as if its days were loaded one by one in ascending order: first the
day's dimension changes, then the day's payments, each bound to the dimension
versions current at that moment, then the new calendar dates. Each batch is
committed as a whole:

1. the three dimensions are written as new snapshots (``v=<batch>``),
2. the cleansed payments are staged, and days that fail their check (an option)
   are held back,
3. the new fact rows and new dates are written as partition ``Batch=<batch>``
   of their append-only tables,
4. one row is appended to ``gold.load_log``.

Readers only see snapshots and partitions of committed batches, so a run
stopped anywhere - even between the writes of one batch - leaves no partial
batch visible, and a restart resumes at the first uncommitted batch, rewriting
whatever that batch had written before the stop. The catalog names of the gold
tables are views that look up the last commit in the log themselves, so the log
row shows all five tables' new state at one moment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.functions.parsing import as_date_col
from cardmart.operators.asof import attach_versions
from cardmart.operators.keys import assign_dense_keys, max_key_value
from cardmart.operators.scd import Scd2Spec, empty_dimension, scd2_apply
from cardmart.plans import silver as S
from cardmart.plans.batches import batch_windows, run_concurrently, with_export_day
from cardmart.plans.star import Star
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import Warehouse, empty_frame, fresh_run_root, path_exists

CUSTOMER_SPEC = Scd2Spec(
    natural_key="CustomerID",
    surrogate_key="CustomerKey",
    tracked=("City", "FullName", "Gender", "Age"),
    attributes=("FullName", "Gender", "City", "Country", "Email", "DateOfBirth", "Age", "AgeGroup", "IsValidEmail"),
)
CARD_SPEC = Scd2Spec(
    natural_key="CardID",
    surrogate_key="CardKey",
    tracked=("CardType", "CreditLimit", "CardStatus"),
    attributes=(
        "CustomerID", "CardType", "CardStatus", "ExpiryDate", "CreditLimit", "CardTier", "IsExpired", "AvailableCredit",
    ),
)
MERCHANT_SPEC = Scd2Spec(
    natural_key="MerchantID",
    surrogate_key="MerchantKey",
    tracked=("MerchantCategory", "RiskLevel", "City"),
    attributes=("MerchantName", "MerchantCategory", "City", "Country", "RiskLevel", "IsHighRisk", "MerchantSegment"),
)

DIMENSIONS = {"Dim_Customer": CUSTOMER_SPEC, "Dim_Card": CARD_SPEC, "Dim_Merchant": MERCHANT_SPEC}
GOLD_TABLES = ["Dim_Date", "Dim_Customer", "Dim_Card", "Dim_Merchant", "Fact_Transactions"]

FACT_COLUMNS = [
    "TransactionKey", "CustomerKey", "CardKey", "MerchantKey", "DateKey", "TransactionID", "Amount", "Currency",
    "TransactionType", "Channel", "FraudScore", "IsFraud", "SpendCategory", "HighValueIndicator",
    "TransactionHour", "DayName", "SourceFileName",
]
# The stored fact also keeps the day each row was loaded on, and the natural keys of members unknown by then.
FACT_STORED_COLUMNS = FACT_COLUMNS + ["LoadedOn", "Awaits"]

_SILVER_SCHEMAS = {
    "Dim_Customer": T.StructType(
        [T.StructField("CustomerID", T.StringType()), T.StructField("FullName", T.StringType()),
         T.StructField("Gender", T.StringType()), T.StructField("City", T.StringType()),
         T.StructField("Country", T.StringType()), T.StructField("Email", T.StringType()),
         T.StructField("DateOfBirth", T.DateType()), T.StructField("Age", T.IntegerType()),
         T.StructField("AgeGroup", T.StringType()), T.StructField("IsValidEmail", T.BooleanType())]
    ),
    "Dim_Card": T.StructType(
        [T.StructField("CardID", T.StringType()), T.StructField("CustomerID", T.StringType()),
         T.StructField("CardType", T.StringType()), T.StructField("CardStatus", T.StringType()),
         T.StructField("ExpiryDate", T.DateType()), T.StructField("CreditLimit", T.DecimalType(18, 2)),
         T.StructField("CardTier", T.StringType()), T.StructField("IsExpired", T.BooleanType()),
         T.StructField("AvailableCredit", T.DecimalType(18, 2))]
    ),
    "Dim_Merchant": T.StructType(
        [T.StructField("MerchantID", T.StringType()), T.StructField("MerchantName", T.StringType()),
         T.StructField("MerchantCategory", T.StringType()), T.StructField("City", T.StringType()),
         T.StructField("Country", T.StringType()), T.StructField("RiskLevel", T.StringType()),
         T.StructField("IsHighRisk", T.BooleanType()), T.StructField("MerchantSegment", T.StringType())]
    ),
}

DATE_SCHEMA = T.StructType(
    [T.StructField("DateKey", T.IntegerType()), T.StructField("FullDate", T.DateType()),
     T.StructField("Day", T.IntegerType()), T.StructField("Month", T.IntegerType()),
     T.StructField("Year", T.IntegerType()), T.StructField("Quarter", T.IntegerType()),
     T.StructField("WeekDay", T.StringType()), T.StructField("IsWeekend", T.BooleanType())]
)
FACT_SCHEMA = T.StructType(
    [T.StructField("TransactionKey", T.LongType()), T.StructField("CustomerKey", T.LongType()),
     T.StructField("CardKey", T.LongType()), T.StructField("MerchantKey", T.LongType()),
     T.StructField("DateKey", T.IntegerType()), T.StructField("TransactionID", T.StringType()),
     T.StructField("Amount", T.DecimalType(18, 2)), T.StructField("Currency", T.StringType()),
     T.StructField("TransactionType", T.StringType()), T.StructField("Channel", T.StringType()),
     T.StructField("FraudScore", T.DecimalType(5, 2)), T.StructField("IsFraud", T.BooleanType()),
     T.StructField("SpendCategory", T.StringType()), T.StructField("HighValueIndicator", T.BooleanType()),
     T.StructField("TransactionHour", T.IntegerType()), T.StructField("DayName", T.StringType()),
     T.StructField("SourceFileName", T.StringType()), T.StructField("LoadedOn", T.DateType()),
     T.StructField("Awaits", T.StructType([T.StructField(s.natural_key, T.StringType()) for s in DIMENSIONS.values()]))]
)
#: ``Snapshot`` is the version of the dimensions, ``Replaced`` the fact batches that this one holds anew.
LOG_SCHEMA = T.StructType(
    [T.StructField("Job", T.StringType()), T.StructField("Batch", T.IntegerType()),
     T.StructField("ThroughDay", T.DateType()), T.StructField("CommittedAt", T.TimestampType()),
     T.StructField("Snapshot", T.IntegerType()), T.StructField("Replaced", T.ArrayType(T.IntegerType()))]
)
DAY_COUNTS = ["FactsLoaded", "DatesAdded", "VersionsOpened", "VersionsClosed"]
#: An ID and a key per row: a batch of up to this many is sent to the facts instead of shuffling them, some 40 MB.
BROADCAST_IDS = 1_000_000
DAYS_SCHEMA = T.StructType(
    [T.StructField("ExportDay", T.DateType()), T.StructField("Run", T.IntegerType()),
     *[T.StructField(c, T.LongType()) for c in DAY_COUNTS]]
)


def gold_name(table: str) -> str:
    return f"gold.{table}"


def date_of_key(col: str = "DateKey") -> Column:
    """The calendar date of a ``yyyyMMdd`` date key."""
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


# -- batches of cleansed rows ------------------------------------------------------

def daily_dimension_batches(feeds: Feeds, first=None, last=None) -> dict[str, DataFrame]:
    """Each export day's dimension rows, cleansed as silver with as-of = that day."""
    day = F.col("_day")
    return {
        "Dim_Customer": S.build_silver_customers(with_export_day(feeds.customers, first, last), day, ["_day"]),
        "Dim_Card": S.build_silver_cards(with_export_day(feeds.cards, first, last), day, ["_day"]),
        "Dim_Merchant": S.build_silver_merchants(with_export_day(feeds.merchants, first, last), ["_day"]),
    }


def daily_payment_batches(feeds: Feeds, first=None, last=None) -> DataFrame:
    """Each export day's payments, cleansed as silver with as-of = that day, de-duplicated within the day."""
    return S.build_silver_transactions(with_export_day(feeds.payments, first, last), F.col("_day"), ["_day"])


def single_batch(silver: S.Silver, as_of) -> tuple[dict[str, DataFrame], DataFrame]:
    """The silver tables at ``as_of`` as one batch dated ``as_of``."""
    day = as_date_col(as_of)
    dims = {
        "Dim_Customer": silver.customers.withColumn("_day", day),
        "Dim_Card": silver.cards.withColumn("_day", day),
        "Dim_Merchant": silver.merchants.withColumn("_day", day),
    }
    return dims, silver.transactions.withColumn("_day", day)


def empty_dimension_batch(spark: SparkSession, table: str) -> DataFrame:
    """A batch with no dimension rows, for loads that bring payments only."""
    fields = list(_SILVER_SCHEMAS[table].fields) + [T.StructField("_day", T.DateType())]
    return empty_frame(spark, T.StructType(fields))


def replay_dimension(spark: SparkSession, batches: DataFrame, table: str, nulls_count: bool = False) -> DataFrame:
    """A dimension built from empty by applying every batch day in order (nothing stored)."""
    spec = replace(DIMENSIONS[table], nulls_count=nulls_count)
    return scd2_apply(empty_dimension(spark, spec, _SILVER_SCHEMAS[table]), batches, spec, key_offset=0)


def replay_dimensions(spark: SparkSession, feeds: Feeds) -> dict[str, DataFrame]:
    """All three dimension histories from replaying their exports, built side by side."""
    batches = daily_dimension_batches(feeds)
    return run_concurrently({t: (lambda t=t: replay_dimension(spark, batches[t], t)) for t in DIMENSIONS})


# -- committed state ----------------------------------------------------------------

@dataclass(frozen=True)
class Commit:
    batch: int
    through_day: dt.date
    snapshot: int
    replaced: tuple[int, ...] = ()


class StarStore:
    """The gold tables of one load job and its commit log.

    With ``nulls_count``, its dimensions also keep versions in which a tracked
    value only appeared or disappeared.
    """

    LOG = "gold.load_log"
    DAYS = "load_days"
    STAGED, CHECKED_DAYS, HELD_BACK = "Staged_Transactions", "Checked_Days", "Held_Back_Transactions"

    def __init__(self, spark: SparkSession, warehouse: str | None = None, job: str = "star", nulls_count: bool = False):
        self.spark = spark
        self.wh = Warehouse(spark, warehouse)
        self.job = job
        self.specs = {table: replace(spec, nulls_count=nulls_count) for table, spec in DIMENSIONS.items()}

    def name(self, table: str) -> str:
        return gold_name(table) if self.job == "star" else f"gold.{self.job}_{table}"

    def last_commit(self) -> Commit | None:
        if not self.wh.exists(self.LOG):
            return None
        last = F.max_by(F.struct("Batch", "ThroughDay", "Snapshot"), "Batch").alias("last")
        row = self.wh.read(self.LOG).filter(F.col("Job") == self.job).agg(last, F.flatten(F.collect_list("Replaced")).alias("replaced")).first()
        return Commit(*row["last"], tuple(row["replaced"])) if row["last"] else None

    def dimension(self, table: str, commit: Commit | None) -> DataFrame:
        spec = DIMENSIONS[table]
        if commit is None:
            return empty_dimension(self.spark, spec, _SILVER_SCHEMAS[table])
        return self.wh.read_snapshot(self.name(table), commit.snapshot).select(*spec.columns)

    def facts(self, commit: Commit | None, keep_batch: bool = False) -> DataFrame:
        return self.wh.read_batches(
            self.name("Fact_Transactions"), commit and commit.batch, FACT_SCHEMA, commit.replaced if commit else (), keep_batch)

    def dates(self, commit: Commit | None) -> DataFrame:
        return self.wh.read_batches(self.name("Dim_Date"), commit and commit.batch, DATE_SCHEMA)

    def days(self, commit: Commit | None) -> DataFrame:
        """Every completed export day, the run that loaded it, and what it changed."""
        return self.wh.read_batches(self.name(self.DAYS), commit and commit.batch, DAYS_SCHEMA)

    def star(self) -> Star:
        """The committed tables, for reports and checks."""
        commit = self.last_commit()
        tables = {table: self.dimension(table, commit) for table in DIMENSIONS}
        tables |= {"Dim_Date": self.dates(commit), "Fact_Transactions": self.facts(commit)}
        return Star(tables, {table: self.name(table) for table in tables})

    def commit(self, batch: int, through_day: dt.date, snapshot: int | None = None, replaced: Sequence[int] = ()) -> None:
        """Make everything written for ``batch`` visible: one new log row, which the tables' names follow."""
        self.register_partitions()
        committed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(self.job, int(batch), through_day, committed_at, int(snapshot or batch), [int(b) for b in replaced])]
        self.wh.append(self.spark.createDataFrame(row, LOG_SCHEMA), self.LOG)

    def register_partitions(self) -> None:
        for table in GOLD_TABLES:
            self.wh.register_batches(self.name(table), f"{self.name(table)}_stored")

    def define_names(self) -> None:
        """Let each table's name show its last committed state, whatever was written since."""
        of_job = f"FROM {self.LOG} WHERE Job = '{self.job}'"
        for table, spec in DIMENSIONS.items():
            self.wh.define_view(self.name(table), f"""
                SELECT {", ".join(spec.columns)} FROM {self.name(table)}_stored
                WHERE v = coalesce((SELECT max_by(Snapshot, Batch) {of_job}), 0)""")
        for table, schema in (("Dim_Date", DATE_SCHEMA), ("Fact_Transactions", FACT_SCHEMA)):
            replaced = f"AND NOT array_contains((SELECT flatten(collect_list(Replaced)) {of_job}), Batch)"
            self.wh.define_view(self.name(table), f"""
                SELECT {", ".join(schema.names)} FROM {self.name(table)}_stored
                WHERE Batch <= coalesce((SELECT max(Batch) {of_job}), 0) {replaced if table == "Fact_Transactions" else ""}""")


def ensure_star_tables(store: StarStore) -> None:
    """Create the five typed gold tables if they do not exist yet (idempotent).

    Each dimension gets an empty snapshot 0 and the date and fact tables an
    empty batch 0, so the star can be queried before its first load. The
    tables' names are defined anew, in case an earlier run stopped before that.
    """
    spark = store.spark
    tasks = {}
    for table, spec in DIMENSIONS.items():
        name = store.name(table)
        if not path_exists(spark, store.wh.snapshot_location(name, 0)):
            empty = empty_dimension(spark, spec, _SILVER_SCHEMAS[table])
            tasks[table] = lambda empty=empty, name=name: store.wh.publish_snapshot(empty, name, 0, register=False)
    for table, schema in (("Dim_Date", DATE_SCHEMA), ("Fact_Transactions", FACT_SCHEMA), (store.DAYS, DAYS_SCHEMA)):
        name = store.name(table)
        if not path_exists(spark, store.wh.batch_location(name, 0)):
            tasks[table] = lambda schema=schema, name=name: store.wh.write_batch(empty_frame(spark, schema), name, 0)
    if not store.wh.exists(store.LOG):
        tasks[store.LOG] = lambda: store.wh.append(empty_frame(spark, LOG_SCHEMA), store.LOG)
    else:
        store.wh.point_to(store.LOG, store.wh.location(store.LOG))
    run_concurrently(tasks, max_workers=6)
    store.register_partitions()
    store.define_names()


# -- one batch ----------------------------------------------------------------------

def first_loads(payments: DataFrame) -> DataFrame:
    """Per TransactionID, the cleansed row of the first day it appears (``_day`` ascending)."""
    w = Window.partitionBy("TransactionID").orderBy(F.col("_day").asc())
    return payments.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def bind_dimension_keys(facts: DataFrame, dims: dict[str, DataFrame], at: str = "_day") -> DataFrame:
    """Attach the surrogate key of the version of each dimension current on ``at``; a miss gives null."""
    out = facts
    for table, spec in DIMENSIONS.items():
        versions = dims[table].select(spec.natural_key, spec.surrogate_key, "StartDate", "EndDate")
        out = attach_versions(out, versions, spec.natural_key, at, [spec.surrogate_key])
    return out


def awaited_members(specs=DIMENSIONS) -> Column:
    """The natural keys of the members that a fact's null keys stand for; null if all keys are known."""
    unknown = [F.col(spec.surrogate_key).isNull() for spec in specs.values()]
    members = [F.when(null, F.col(spec.natural_key)).alias(spec.natural_key) for null, spec in zip(unknown, specs.values(), strict=True)]
    return F.when(reduce(Column.__or__, unknown), F.struct(*members))


def build_fact_rows(payments: DataFrame, new: DataFrame, dims: dict[str, DataFrame], key_offset: int) -> DataFrame:
    """Fact rows of the ``payments`` that ``new`` names by TransactionID and ``_day``.

    ``new`` holds the members' natural keys besides. Only these few columns are
    shuffled to each dimension and numbered; whole payments are shuffled once.
    """
    members = [spec.natural_key for spec in DIMENSIONS.values()]
    bound = bind_dimension_keys(new.select("TransactionID", "_day", *members), dims)
    bound = bound.withColumns({"LoadedOn": F.col("_day"), "Awaits": awaited_members()}).drop(*members)
    keyed = assign_dense_keys(bound, ["LoadedOn", "TransactionID"], "TransactionKey", key_offset, global_order=False)
    rows = payments.join(keyed, ["TransactionID", "_day"])
    return rows.withColumn("DateKey", R.date_key("TransactionDate")).select(*FACT_STORED_COLUMNS)


def not_loaded(arrivals: DataFrame, loaded: DataFrame, n_arrivals: int) -> DataFrame:
    """``arrivals`` whose TransactionID is not among the ``loaded`` facts.

    A daily batch is small beside the facts, so its IDs go to them and only
    those found there come back; the facts are scanned but not shuffled.
    """
    ids = arrivals.select("TransactionID")
    found = loaded.select("TransactionID").join(F.broadcast(ids) if n_arrivals <= BROADCAST_IDS else ids, "TransactionID", "left_semi").distinct()
    return arrivals.join(found, "TransactionID", "left_anti")


def passing_days(store: StarStore, staged: DataFrame, violates: Column, batch: int) -> DataFrame:
    """The ``staged`` payments of days without a violation; the others are stored apart, with each day's counts."""
    violation = F.coalesce(violates, F.lit(False))
    days = staged.groupBy(F.col("_day").alias("ExportDay")).agg(
        F.count(F.lit(1)).alias("StagedRows"), F.count_if(violation).alias("Violations"))
    store.wh.write_batch(days, store.name(store.CHECKED_DAYS), batch)
    failed = store.wh.read_batch(store.name(store.CHECKED_DAYS), batch).filter("Violations > 0").select(F.col("ExportDay").alias("_day"))
    # One row per export day, so bounded by the calendar.
    store.wh.write_batch(staged.join(F.broadcast(failed), "_day", "left_semi"), store.name(store.HELD_BACK), batch)
    return staged.join(F.broadcast(failed), "_day", "left_anti")


def changes_by_day(export_days: DataFrame, facts: DataFrame, new_dates: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """What each of ``export_days`` (``ExportDay``) changed, from the facts and dates of one batch and the dimensions after it.

    A date counts for the day whose facts brought it first.
    """
    def counted(rows: DataFrame, day: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(day).alias("ExportDay")).agg(F.count(F.lit(1)).alias("_n")).select("ExportDay", F.lit(name).alias("_what"), "_n")

    first_use = facts.groupBy("DateKey").agg(F.min("LoadedOn").alias("LoadedOn"))
    counts = [counted(facts, "LoadedOn", "FactsLoaded"), counted(new_dates.join(first_use, "DateKey"), "LoadedOn", "DatesAdded")]
    for dim in dims.values():
        counts += [counted(dim, "StartDate", "VersionsOpened"), counted(dim, "EndDate", "VersionsClosed")]
    changes = reduce(DataFrame.unionByName, counts).groupBy("ExportDay").agg(
        *[F.sum(F.when(F.col("_what") == c, F.col("_n"))).alias(c) for c in DAY_COUNTS])
    return export_days.join(changes, "ExportDay", "left").na.fill(0, DAY_COUNTS)


@dataclass
class BatchResult:
    batch: int
    new_rows: dict[str, int]


def load_batch(
    store: StarStore,
    dim_batches: dict[str, DataFrame],
    payments: DataFrame,
    through_day: dt.date,
    on_step: Callable[[int, str], None] | None = None,
    one_row_per_transaction: bool = False,
    export_days: DataFrame | None = None,
    violates: Column | None = None,
) -> BatchResult:
    """Apply one batch on top of the last committed one and commit it.

    ``on_step(batch, step)`` is called after each write, e.g. for progress
    reporting. ``one_row_per_transaction`` says the payments already hold one
    row per TransactionID (as silver does), so no first-load selection is needed.
    ``export_days`` (``ExportDay``, ``Run``) are recorded as completed, with what each changed.
    Days with a payment that ``violates`` a rule load no facts.
    """
    prev = store.last_commit()
    batch = (prev.batch if prev else 0) + 1

    def step(name: str) -> None:
        if on_step:
            on_step(batch, name)

    new_rows: dict[str, int] = {}

    def load_dimension(table: str):
        spec = store.specs[table]
        old = store.dimension(table, prev)
        offset = max_key_value(old, spec.surrogate_key) if prev else 0
        updated = scd2_apply(old, dim_batches[table], spec, key_offset=offset)
        return store.wh.publish_snapshot(
            updated, store.name(table), batch, F.count_if(F.col(spec.surrogate_key) > offset), register=False
        )

    # The three dimensions are independent: their jobs run side by side.
    loaded_dims = run_concurrently({t: (lambda t=t: load_dimension(t)) for t in DIMENSIONS})
    new_dims: dict[str, DataFrame] = {}
    for table in DIMENSIONS:
        new_dims[table], new_rows[table] = loaded_dims[table]
        step(f"{table} written")

    # Binding the payments to three dimensions reads them several times, so they are cleansed and stored once.
    n_staged = store.wh.write_batch(payments, store.name(store.STAGED), 0)
    staged = store.wh.read_batch(store.name(store.STAGED), 0)
    if violates is not None:
        staged = passing_days(store, staged, violates, batch)
    loaded = store.facts(prev)
    ids = staged.select("TransactionID", "_day", *[spec.natural_key for spec in DIMENSIONS.values()])
    arrivals = ids if one_row_per_transaction else first_loads(ids)
    candidates = not_loaded(arrivals, loaded, n_staged) if prev else arrivals
    offset = max_key_value(loaded, "TransactionKey") if prev else 0
    facts = build_fact_rows(staged, candidates, new_dims, offset)
    new_rows["Fact_Transactions"] = store.wh.write_batch(facts, store.name("Fact_Transactions"), batch)
    step("Fact_Transactions written")

    written = store.wh.read_batch(store.name("Fact_Transactions"), batch)
    dates = S.build_silver_dates(written.select(date_of_key("DateKey").alias("TransactionDate")))
    new_dates = dates.join(store.dates(prev).select("DateKey"), "DateKey", "left_anti")
    new_rows["Dim_Date"] = store.wh.write_batch(new_dates, store.name("Dim_Date"), batch)
    step("Dim_Date written")
    if export_days is not None:
        added = store.wh.read_batch(store.name("Dim_Date"), batch)
        store.wh.write_batch(changes_by_day(export_days, written, added, new_dims), store.name(store.DAYS), batch)

    store.commit(batch, through_day)
    step("committed")
    return BatchResult(batch, new_rows)


# -- loads ----------------------------------------------------------------------------

def load_silver_batch(
    spark: SparkSession,
    feeds: Feeds,
    as_of=DEFAULT_AS_OF,
    warehouse: str | None = None,
    store: StarStore | None = None,
    silver=None,
) -> BatchResult:
    """Load the silver tables at ``as_of`` into the star schema as one batch dated ``as_of``.

    ``silver`` may be stored silver tables; by default they are built from ``feeds``.
    """
    store = store or StarStore(spark, warehouse)
    ensure_star_tables(store)
    dims, payments = single_batch(silver or S.Silver(feeds, as_of), as_of)
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return load_batch(store, dims, payments, day, one_row_per_transaction=True)


def export_days_of(feeds: Feeds, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The distinct export days of the four feeds as ``ExportDay``."""
    return reduce(DataFrame.unionByName, [
        with_export_day(feed.select("LoadDate"), first, last).select(F.col("_day").alias("ExportDay")).distinct()
        for feed in (feeds.customers, feeds.cards, feeds.merchants, feeds.payments)]).distinct()


def replay_exports(
    spark: SparkSession,
    feeds: Feeds,
    store: StarStore,
    days_per_batch: int | None = None,
    on_step: Callable[[int, str], None] | None = None,
    through: dt.date | None = None,
    violates: Column | None = None,
) -> list[BatchResult]:
    """Replay every daily export that is not loaded yet into the star schema, or those up to the day ``through``.

    The commit log holds the last export day that is complete; the replay goes
    on from the day after it, whatever the batches of earlier runs were. Each
    completed day is recorded with what it changed (:meth:`StarStore.days`).
    Days with a payment that ``violates`` a rule load no facts, now or later.

    Within a batch, days are applied in order (dimension changes of a day
    first, then that day's payments); batches are committed one at a time.
    """
    ensure_star_tables(store)
    done = store.last_commit()
    after = done.through_day + dt.timedelta(days=1) if done else None
    first, last = export_days_of(feeds, after, through).agg(F.min("ExportDay"), F.max("ExportDay")).first()
    run = 1 + (store.days(done).agg(F.max("Run")).first()[0] or 0)
    results = []
    for lo, hi in batch_windows(first, last, days_per_batch):
        days = export_days_of(feeds, lo, hi).withColumn("Run", F.lit(run))
        results.append(load_batch(
            store, daily_dimension_batches(feeds, lo, hi), daily_payment_batches(feeds, lo, hi), hi, on_step,
            export_days=days, violates=violates))
    return results


def loaded_facts_with_versions(store: StarStore) -> DataFrame:
    """Committed facts with the StartDate of the dimension versions they are bound to."""
    commit = store.last_commit()
    out = store.facts(commit).withColumn("TransactionDate", date_of_key("DateKey"))
    for table, prefix in (("Dim_Customer", "Customer"), ("Dim_Card", "Card"), ("Dim_Merchant", "Merchant")):
        sk = DIMENSIONS[table].surrogate_key
        versions = store.dimension(table, commit).select(sk, F.col("StartDate").alias(f"{prefix}VersionStart"))
        out = out.join(versions, sk, "left")
    return out


REPLAY_COLUMNS = [
    "TransactionID", "LoadedOn", "TransactionDate", "Amount", "IsFraud",
    "CustomerVersionStart", "CardVersionStart", "MerchantVersionStart",
]


# -- job entry points --------------------------------------------------------------------

def _fresh_store(spark: SparkSession, label: str, warehouse: str | None) -> StarStore:
    return StarStore(spark, warehouse or fresh_run_root(spark, label))


def _dimension_history(spark: SparkSession, feed_dir: str, table: str, warehouse: str | None) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, table.lower()))
    history = replay_dimension(spark, daily_dimension_batches(feeds)[table], table)
    written, _ = wh.publish_snapshot(history, gold_name(table), 1)
    return written.select(*DIMENSIONS[table].columns)


def dim_customer_scd2(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type 2 history of customers from replaying the cardholders exports day by day into Dim_Customer."""
    return _dimension_history(spark, feed_dir, "Dim_Customer", warehouse)


def dim_card_scd2(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type 2 history of cards from replaying the cards exports day by day into Dim_Card."""
    return _dimension_history(spark, feed_dir, "Dim_Card", warehouse)


def dim_merchant_scd2(spark: SparkSession, feed_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type 2 history of merchants from replaying the merchants exports day by day into Dim_Merchant."""
    return _dimension_history(spark, feed_dir, "Dim_Merchant", warehouse)


def dim_date_load(
    spark: SparkSession, feed_dir: str, as_of_dates=("2024-12-31", DEFAULT_AS_OF), warehouse: str | None = None
) -> DataFrame:
    """Append the calendar dates of cleansed transactions to Dim_Date, never adding a date twice.

    Loads the silver calendar at each as-of date in turn into an empty Dim_Date.
    """
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "dim_date"))
    name = gold_name("Dim_Date")
    for as_of in as_of_dates:
        existing = wh.read_or_empty(name, DATE_SCHEMA).select("DateKey")
        wh.append(S.Silver(feeds, as_of).dates.join(existing, "DateKey", "left_anti"), name)
    return wh.read(name).select(*S.DATE_COLUMNS)


def fact_transactions_load(
    spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Load cleansed transactions into the fact with surrogate keys of the current dimension versions."""
    store = _fresh_store(spark, "fact_load", warehouse)
    load_silver_batch(spark, Feeds(spark, feed_dir), as_of, store=store)
    return store.facts(store.last_commit()).select(*FACT_COLUMNS)


def _new_rows_report(spark: SparkSession, results: list[tuple[int, BatchResult]], with_run: bool) -> DataFrame:
    rows = []
    for run, result in results:
        for table in GOLD_TABLES:
            rows.append(((run,) if with_run else ()) + (table, int(result.new_rows.get(table, 0))))
    if with_run:
        return spark.createDataFrame(rows, "Run int, TableName string, RowsWritten bigint")
    return spark.createDataFrame(rows, "TableName string, NewRows bigint")


def gold_load(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load the whole star schema from the silver tables in one run; report rows appended per gold table."""
    store = _fresh_store(spark, "gold_load", warehouse)
    result = load_silver_batch(spark, Feeds(spark, feed_dir), as_of, store=store)
    return _new_rows_report(spark, [(1, result)], with_run=False)


def load_row_metrics(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Rows written by two consecutive gold loads over the same silver tables; the rerun writes none."""
    store = _fresh_store(spark, "load_metrics", warehouse)
    feeds = Feeds(spark, feed_dir)
    built = S.Silver(feeds, as_of)
    for entity in ("customers", "cards", "merchants", "transactions"):
        store.wh.overwrite(built.table(entity), S.SILVER_TABLES[entity])
    runs = [(run, load_silver_batch(spark, feeds, as_of, store=store, silver=S.StoredSilver(store.wh))) for run in (1, 2)]
    return _new_rows_report(spark, runs, with_run=True)


def extract_history_replay(
    spark: SparkSession, feed_dir: str, days_per_batch: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the gold star by replaying every daily export in order.

    Each fact is bound to the dimension versions current on the day it loaded.
    """
    store = _fresh_store(spark, "replay", warehouse)
    replay_exports(spark, Feeds(spark, feed_dir), store, days_per_batch)
    return loaded_facts_with_versions(store).select(*REPLAY_COLUMNS)


def next_exports_load(
    spark: SparkSession, feed_dir: str, first_run_through: str = "2025-06-30", days_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the exports in two runs, the second going on after the last day of the first; what each day changed."""
    store = _fresh_store(spark, "next_exports", warehouse)
    feeds = Feeds(spark, feed_dir)
    replay_exports(spark, feeds, store, days_per_batch, through=dt.date.fromisoformat(first_run_through))
    replay_exports(spark, feeds, store, days_per_batch)
    return store.days(store.last_commit()).select(*DAYS_SCHEMA.names)


def checked_exports_publish(
    spark: SparkSession, feed_dir: str, days_per_batch: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Replay the exports, holding back the facts of days with a fraud score outside 0 to 1; each day's check and facts."""
    store, feeds = _fresh_store(spark, "checked_exports", warehouse), Feeds(spark, feed_dir)
    replay_exports(spark, feeds, store, days_per_batch, violates=~F.col("FraudScore").between(0, 1))
    commit = store.last_commit()
    checked = store.wh.read_batches(store.name(store.CHECKED_DAYS), commit.batch)
    exported = with_export_day(feeds.payments.select("LoadDate")).select(F.col("_day").alias("ExportDay")).distinct()
    loaded = store.days(commit).select("ExportDay", "FactsLoaded")
    return exported.join(checked, "ExportDay", "left").join(loaded, "ExportDay", "left").na.fill(0).select(
        "ExportDay", "StagedRows", "Violations", (F.col("Violations") == 0).alias("Published"), "FactsLoaded")


class Interrupted(RuntimeError):
    """Raised by an ``on_step`` hook to stop a load at a chosen point."""


def restart_after_stop(
    spark: SparkSession,
    feed_dir: str,
    days_per_batch: int = 700,
    stop_at: tuple[tuple[int, str], ...] = ((1, "Dim_Card written"), (2, "Fact_Transactions written"), (2, "committed")),
    warehouse: str | None = None,
) -> DataFrame:
    """The export replay stopped at several points (including between the writes of one batch) and resumed.

    The load is stopped once at each (batch, step) of ``stop_at`` and
    restarted on the same input until it completes. The result equals one
    uninterrupted replay: committed batches are never re-applied and an
    interrupted batch is rewritten from its start.
    """
    store = _fresh_store(spark, "restart", warehouse)
    feeds = Feeds(spark, feed_dir)
    pending = set(stop_at)

    def stop_once(batch: int, step: str) -> None:
        if (batch, step) in pending:
            pending.discard((batch, step))
            raise Interrupted(f"batch {batch}: {step}")

    while True:
        try:
            replay_exports(spark, feeds, store, days_per_batch, on_step=stop_once)
            break
        except Interrupted:
            continue
    return loaded_facts_with_versions(store).select(*REPLAY_COLUMNS)
