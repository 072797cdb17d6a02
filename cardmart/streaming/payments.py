"""The payment stream: landing, cleansing, fact append, fraud alerts and daily fraud windows.

Two Structured Streaming queries read the payment feed as it arrives (files in
a landing folder, in export order). The first lands every row unchanged, plus
``IngestedAt``, in ``bronze.transactions``. The second hands each micro-batch to
``foreachBatch``, which updates four outputs:

* ``silver.transactions`` - cleansed rows, one per TransactionID, first arrival wins;
* ``gold.Fact_Transactions`` - fact rows keyed against fixed dimensions;
* ``gold.fraud_alerts`` - one alert per transaction the fraud rule flags;
* ``gold.daily_fraud_windows`` - per transaction day, emitted once it is final.

Exactly once across restarts: everything a micro-batch writes goes to
partition ``Batch=<id>`` of its table (rewritten whole if the batch runs
again after a failure), readers only take batches recorded in the stream's
commit log, and a batch already in the log is skipped when replayed.

A re-sent transaction is known by its TransactionID: a streaming aggregate keeps
the first arrival of every ID in Spark's state store, which is spread over the
executors and touched only at the IDs of the micro-batch. Nothing reads the
IDs of earlier batches.

Exports arrive in ``LoadDate`` order, but a micro-batch may end inside an
export day. Rows of the newest ``LoadDate`` seen so far are therefore held
back (``pending``) until a later export shows up, so the first arrival of a
TransactionID is chosen among all rows of its export, by the same total
order as the batch job; ``finish`` releases the held rows once the input is
complete. A transaction day's window is final once the stream has passed the
day plus the lateness allowance: no row that still counts can arrive after.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.operators.cleanse import require_not_null
from cardmart.operators.keys import assign_dense_keys
from cardmart.plans import gold as G
from cardmart.plans import silver as S
from cardmart.plans.batches import export_day, run_concurrently
from cardmart.session import RECOMMENDED_CONF
from cardmart.sources.feeds import PAYMENT_COLUMNS, Feeds
from cardmart.sources.tables import Warehouse, empty_frame, path_exists

PAYMENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PAYMENT_COLUMNS])

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: The state lies in RocksDB on disk; a write there need not look its key up first, as nothing asks how many rows the state has.
STATE_CONF = {
    STATE_PROVIDER: RECOMMENDED_CONF[STATE_PROVIDER],
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BRONZE = "bronze.transactions"
SILVER = "silver.transactions"
FACT = "gold.Fact_Transactions"
ALERTS = "gold.fraud_alerts"
WINDOWS = "gold.daily_fraud_windows"
ARRIVALS = "silver.stream_arrivals"
PENDING = "silver.stream_pending"
OPEN_WINDOWS = "gold.stream_open_windows"
LOG = "gold.stream_commits"

ARRIVAL_SCHEMA = T.StructType([*PAYMENT_SCHEMA.fields, T.StructField("IsNew", T.BooleanType()), T.StructField("LastLoadDate", T.StringType())])
LOG_SCHEMA = T.StructType(
    [T.StructField("BatchId", T.LongType()), T.StructField("Frontier", T.StringType()),
     T.StructField("MaxTransactionKey", T.LongType()), T.StructField("Final", T.BooleanType()),
     T.StructField("SourceBatch", T.LongType())]
)
WINDOW_SCHEMA = T.StructType(
    [T.StructField("WindowDate", T.DateType()), T.StructField("Transactions", T.LongType()),
     T.StructField("FraudCount", T.LongType()), T.StructField("TotalAmount", T.DecimalType(28, 2))]
)
ALERT_COLUMNS = ["TransactionID", "CardID", "MerchantID", "TransactionDate", "Amount", "FraudScore", "AlertReason"]


def alert_reason() -> F.Column:
    amount = F.col("Amount") > F.lit(R.FRAUD_AMOUNT_ABOVE)
    score = F.coalesce(F.col("FraudScore") > F.lit(R.FRAUD_SCORE_ABOVE), F.lit(False))
    return F.when(amount & score, "BOTH").when(amount, "AMOUNT").when(score, "SCORE")


def fraud_alerts(silver_rows: DataFrame) -> DataFrame:
    """One alert per transaction the fraud rule flags (a null flag is no alert)."""
    return silver_rows.filter(F.col("IsFraud")).withColumn("AlertReason", alert_reason()).select(*ALERT_COLUMNS)


def counted_for_windows(silver_rows: DataFrame, lateness_days: int) -> DataFrame:
    """Rows that count towards their day's window: loaded at most ``lateness_days`` after it."""
    return silver_rows.filter(F.datediff(export_day(), F.col("TransactionDate")) <= lateness_days)


def window_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("TransactionDate").alias("WindowDate")).agg(
        F.count(F.lit(1)).alias("Transactions"),
        R.fraud_count("IsFraud").alias("FraudCount"),
        F.sum("Amount").cast("decimal(28,2)").alias("TotalAmount"),
    )


def earliest(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """The first arrival of each TransactionID: the least LoadDate, then the least other columns from left to right, nulls first."""
    order = ["LoadDate", *[c for c in PAYMENT_COLUMNS if c not in ("LoadDate", "TransactionID")]]
    first = rows.groupBy("TransactionID").agg(F.min(F.struct(*order)).alias("_first"), *aggregates)
    return first.select("*", "_first.*").drop("_first")


def first_arrivals(payments: DataFrame) -> DataFrame:
    """Over a stream, the first arrival so far of each TransactionID in the micro-batch.

    ``IsNew`` tells whether no earlier micro-batch had the ID: all its rows then
    have the one time of this micro-batch. ``LastLoadDate`` is its newest export.
    """
    timed = require_not_null(payments, S.TRANSACTION_KEYS).withColumn("_at", F.current_timestamp())
    found = earliest(timed, F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.max("LoadDate").alias("LastLoadDate"))
    return found.withColumn("IsNew", F.col("_from") == F.col("_to")).select(*ARRIVAL_SCHEMA.names)


def released_once(held: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows not yet released: those ``held`` back so far, and a micro-batch's first arrivals that are new or replace a held row.

    A micro-batch's row is the first of all arrivals of its ID, the held one among
    them. New rows pass without a shuffle; only re-sent and held ones are compared.
    """
    again = batch.filter(~F.col("IsNew")).select(*PAYMENT_COLUMNS)
    resent = again.join(held.select("TransactionID"), "TransactionID", "left_semi")
    kept = held.join(again.select("TransactionID"), "TransactionID", "left_anti")
    return reduce(DataFrame.unionByName, [batch.filter("IsNew").select(*PAYMENT_COLUMNS), resent, kept])


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended, then raise the first failure; none is left running for a restart to meet."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]


class PaymentStream:
    """The streaming payment pipeline over one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, lateness_days: int = 8):
        self.spark = spark
        self.wh = Warehouse(spark, root)
        self.as_of = as_of
        self.lateness_days = lateness_days
        self.on_step: Callable[[int, str], None] | None = None

    # -- state --------------------------------------------------------------
    def last_commit(self):
        if not self.wh.exists(LOG):
            return None
        return self.wh.read(LOG).orderBy(F.col("BatchId").desc()).first()

    def committed(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        last = self.last_commit()
        return self.wh.read_batches(name, last and last["BatchId"], schema)

    def _previous(self, name: str, last, schema: T.StructType) -> DataFrame:
        if last is None or not path_exists(self.spark, self.wh.batch_location(name, last["BatchId"])):
            return empty_frame(self.spark, schema)
        return self.wh.read_batch(name, last["BatchId"])

    # -- dimensions ------------------------------------------------------------
    def ensure_dimensions(self, feeds: Feeds) -> None:
        """Load the silver dimensions at ``as_of`` once; they stay fixed while the stream runs."""
        missing = [t for t in G.DIMENSIONS if not path_exists(self.spark, self.wh.snapshot_location(G.gold_name(t), 1))]
        if not missing:
            return
        dims, _ = G.single_batch(S.Silver(feeds, self.as_of), self.as_of)

        def load(table: str) -> None:
            spec = G.DIMENSIONS[table]
            dim = G.scd2_apply(G.empty_dimension(self.spark, spec, G._SILVER_SCHEMAS[table]), dims[table], spec)
            self.wh.publish_snapshot(dim, G.gold_name(table), 1, register=False)

        run_concurrently({table: lambda table=table: load(table) for table in missing})
        for table in missing:
            self.wh.point_to(G.gold_name(table), self.wh.snapshot_location(G.gold_name(table), 1))

    def current_dimension(self, table: str) -> DataFrame:
        return self.wh.read_snapshot(G.gold_name(table), 1).filter(F.col("IsCurrent"))

    # -- one micro-batch ----------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int | None, final: bool = False) -> None:
        """Apply one micro-batch of first arrivals, or with no ``batch_id`` the release of held rows.

        Writes have their own numbering, so a release takes no number that a
        later micro-batch will have.
        """
        last = self.last_commit()
        source = last["SourceBatch"] if last is not None else None
        if batch_id is not None and source is not None and batch_id <= source:
            return
        n = last["BatchId"] + 1 if last is not None else 0
        # Stored first, so that the stream's state is worked through once however often the rows are read.
        self.wh.write_batch(batch, ARRIVALS, n)
        self._process(self.wh.read_batch(ARRIVALS, n), n, last, final, source if batch_id is None else int(batch_id))

    def _process(self, batch: DataFrame, n: int, last, final: bool, source: int | None) -> None:
        newest = [batch.agg(F.max("LastLoadDate")).first()[0], last and last["Frontier"]]
        frontier = max(filter(None, newest), default=None)
        # An ID that came before and is no longer held has been released already.
        new = released_once(self._previous(PENDING, last, PAYMENT_SCHEMA), batch)
        waits = F.lit(False) if final else F.coalesce(F.col("LoadDate") == F.lit(frontier), F.lit(False))
        cleansed = S.transaction_values(new.filter(~waits)).filter(S.amount_passes() & S.date_passes(self.as_of))
        self._write_side_by_side(n, {PENDING: new.filter(waits), SILVER: cleansed.select(*S.TRANSACTION_COLUMNS)})
        if self.on_step:
            self.on_step(n, "silver written")
        silver_rows = self.wh.read_batch(SILVER, n)

        offset = int(last["MaxTransactionKey"]) if last is not None else 0
        totals = window_totals(counted_for_windows(silver_rows, self.lateness_days))
        merged = self._previous(OPEN_WINDOWS, last, WINDOW_SCHEMA).unionByName(totals).groupBy("WindowDate").agg(
            F.sum("Transactions").cast("long").alias("Transactions"),
            F.sum("FraudCount").cast("long").alias("FraudCount"),
            F.sum("TotalAmount").cast("decimal(28,2)").alias("TotalAmount"),
        )
        if frontier is None:
            done, still_open = merged, merged.limit(0)
        else:
            horizon = F.date_sub(F.to_date(F.lit(frontier[:10])), self.lateness_days)
            done = merged.filter(F.col("WindowDate") < horizon)
            still_open = merged.filter(F.col("WindowDate") >= horizon)
        written = run_concurrently({
            FACT: lambda: self.wh.write_batch(self.fact_rows(silver_rows, offset), FACT, n),
            "others": lambda: self._write_side_by_side(n, {ALERTS: fraud_alerts(silver_rows), WINDOWS: done, OPEN_WINDOWS: still_open}),
        })

        log = self.spark.createDataFrame([(n, frontier, offset + written[FACT], final, source)], LOG_SCHEMA)
        self.wh.write_batch(log, LOG, n)
        self.wh.register_batches(LOG)

    def _write_side_by_side(self, n: int, tables: dict[str, DataFrame]) -> None:
        run_concurrently({name: lambda name=name: self.wh.write_batch(tables[name], name, n) for name in tables})

    def fact_rows(self, silver_rows: DataFrame, offset: int) -> DataFrame:
        """Fact rows with the current dimension keys; only IDs are sorted and joined to the dimensions, whole rows once."""
        members = [spec.natural_key for spec in G.DIMENSIONS.values()]
        keys = assign_dense_keys(silver_rows.select("TransactionID", *members), ["TransactionID"], "TransactionKey", offset)
        for table, spec in G.DIMENSIONS.items():
            cur = self.current_dimension(table).select(spec.natural_key, spec.surrogate_key)
            keys = keys.join(cur, spec.natural_key, "left")
        out = silver_rows.join(keys.drop(*members), "TransactionID").withColumn("DateKey", R.date_key("TransactionDate"))
        return out.select(*G.FACT_COLUMNS)

    # -- running --------------------------------------------------------------------
    def stream_session(self) -> SparkSession:
        """A session with the caller's settings, but whose stream state lies in RocksDB on disk.

        The state has a row for every TransactionID so far, which outgrows the executors' heap.
        """
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if self.spark.conf.isModifiable(name):
                session.conf.set(name, value)
        for name, value in STATE_CONF.items():
            session.conf.set(name, value)
        return session

    def run(
        self, source_dir: str, feeds: Feeds, files_per_batch: int = 1, on_step: Callable[[int, str], None] | None = None
    ) -> None:
        """Process everything that has landed since the last run, the landing and the cleansing side by side.

        A failure is raised; calling ``run`` again resumes at the micro-batch
        that failed. ``on_step`` is told the number of the write and the step
        that it has reached.
        """
        self.ensure_dimensions(feeds)
        self.on_step = on_step
        source = self.stream_session().readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
        landing = source.withColumn("IngestedAt", F.current_timestamp()).writeStream.format("parquet").option("path", self.wh.location(BRONZE))
        payments = first_arrivals(source).writeStream.outputMode("update").foreachBatch(self.process)
        await_all([
            writer.option("checkpointLocation", f"{self.wh.root}/_checkpoints/{name}").trigger(availableNow=True).start()
            for name, writer in (("landing", landing), ("payments", payments))
        ])
        self.register()

    def finish(self) -> None:
        """Release the held-back rows and windows once the input is complete for now.

        Files that land later are taken up by the next ``run``; windows still
        within their lateness allowance go on counting.
        """
        last = self.last_commit()
        if last is not None and last["Final"]:
            return
        self.process(empty_frame(self.spark, ARRIVAL_SCHEMA), None, final=True)
        self.register()

    def register(self) -> None:
        """Let the stream's tables be queried by name."""
        self.wh.point_to(BRONZE, self.wh.location(BRONZE))
        for name in (SILVER, FACT, ALERTS, WINDOWS):
            self.wh.register_batches(name)

    # -- outputs --------------------------------------------------------------------
    def bronze(self) -> DataFrame:
        return self.wh.read(BRONZE)

    def silver(self) -> DataFrame:
        return self.committed(SILVER)

    def facts(self) -> DataFrame:
        return self.committed(FACT)

    def alerts(self) -> DataFrame:
        return self.committed(ALERTS)

    def windows(self) -> DataFrame:
        """Final windows; after ``finish``, also those that later files may still add to."""
        last, final = self.last_commit(), self.committed(WINDOWS, WINDOW_SCHEMA)
        return final.unionByName(self.wh.read_batch(OPEN_WINDOWS, last["BatchId"])) if last and last["Final"] else final

