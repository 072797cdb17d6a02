"""Ingestion: landing the raw feeds in bronze, driven by a fixed list or by the ingestion configuration.

Bronze keeps the feeds as delivered - every column text, repeated rows and
null keys included - and stamps each row with the run's load time in
``LoadDate``. The export time the feed itself carried is kept alongside as
``SourceLoadDate``, so the silver layer can still choose the latest export of
each key after the bronze stamp has replaced ``LoadDate``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.plans import silver as S
from cardmart.sources.feeds import BRONZE_TABLES, FEED_COLUMNS, Feeds, read_csv, read_feed
from cardmart.sources.tables import Warehouse, fresh_run_root, path_exists

SOURCE_LOAD_DATE = "SourceLoadDate"


def run_timestamp() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stamp_load(df: DataFrame, ts: dt.datetime) -> DataFrame:
    """Every column as text, ``LoadDate`` replaced by the run's timestamp, the feed's own kept aside."""
    cols = [F.col(c).cast("string").alias(c) for c in df.columns if c != "LoadDate"]
    source = F.col("LoadDate").cast("string") if "LoadDate" in df.columns else F.lit(None).cast("string")
    return df.select(*cols, F.lit(ts).cast("timestamp").alias("LoadDate"), source.alias(SOURCE_LOAD_DATE))


def land(wh: Warehouse, df: DataFrame, target: str, ts: dt.datetime) -> int:
    """Overwrite ``target`` with the stamped feed rows; returns the rows written."""
    return wh.overwrite(stamp_load(df, ts), target)


def bronze_ingest(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, fmt: str = "parquet", ts: dt.datetime | None = None
) -> DataFrame:
    """Land the four raw feeds as all-string bronze tables stamped with one load time."""
    wh = Warehouse(spark, warehouse)
    wh.ensure_schema("bronze")
    ts = ts or run_timestamp()
    rows = [(target, land(wh, read_feed(spark, feed_dir, feed, fmt), target, ts)) for feed, target in BRONZE_TABLES.items()]
    return spark.createDataFrame(rows, "TableName string, Rows bigint")


def bronze_feeds(wh: Warehouse) -> dict[str, DataFrame]:
    """The bronze copies of the feeds, with the feeds' own export time back in ``LoadDate``."""
    out = {}
    for feed, table in BRONZE_TABLES.items():
        df = wh.read(table)
        out[feed] = df.select(
            *[F.col(SOURCE_LOAD_DATE).alias("LoadDate") if c == "LoadDate" else F.col(c) for c in FEED_COLUMNS[feed]]
        )
    return out


class BronzeFeeds(Feeds):
    """Feeds read back from the bronze layer of a warehouse."""

    def __init__(self, spark: SparkSession, wh: Warehouse):
        super().__init__(spark, wh.root)
        self._tables = bronze_feeds(wh)

    def table(self, name: str) -> DataFrame:
        return self._tables[name]


CONFIG_SCHEMA = "SourceName string, TargetTable string, Rows bigint, LoadOrder int"


def enabled_sources(config: DataFrame) -> list:
    """The enabled entries of the ingestion configuration in load order (ties by SourceID).

    The configuration is a short list of sources, read to drive one landing
    job per entry.
    """
    return (
        config.filter(F.col("IsEnabled"))
        .orderBy("LoadOrder", "SourceID")
        .select("SourceName", "SourceTable", "TargetTable", "LoadOrder")
        .collect()
    )


def config_driven_ingest(
    spark: SparkSession, feed_dir: str, warehouse: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Land every enabled source of the ingestion configuration in load order; rows per source.

    Disabled entries are never read. An enabled entry whose table is missing
    fails the run.
    """
    wh = Warehouse(spark, warehouse)
    feeds = Feeds(spark, feed_dir, fmt)
    ts = run_timestamp()
    rows = []
    for entry in enabled_sources(feeds.source_config):
        source = read_feed(spark, feed_dir, entry["SourceTable"], fmt)
        rows.append((entry["SourceName"], entry["TargetTable"], land(wh, source, entry["TargetTable"], ts), entry["LoadOrder"]))
    return spark.createDataFrame(rows, CONFIG_SCHEMA)


# -- relational extraction ---------------------------------------------------------------

def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    landing_dir: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> int:
    """Copy one relational table into the CSV landing zone; returns the rows landed.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return land_csv(reader.load(), landing_dir, table)


def land_csv(df: DataFrame, landing_dir: str, name: str) -> int:
    """Write a source table as headered CSV under ``landing_dir/name``; returns the rows written.

    Values come back from ``read_csv`` as they were: outer spaces stay, and
    empty text is quoted, which tells it from null.
    """
    obs = Observation(f"landed_{name}")
    as_text = df.select([F.col(c).cast("string") for c in df.columns])
    as_text.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{landing_dir}/{name}")
    return int(obs.get["rows"])


def jdbc_source_extract(
    spark: SparkSession, feed_dir: str, landing_dir: str | None = None, jdbc_url: str | None = None
) -> DataFrame:
    """Copy each enabled configured source table into the CSV landing zone, ready for bronze ingestion.

    With ``jdbc_url`` the tables are read from that database; without one the
    configured tables are read from ``feed_dir``, which stands in for the
    relational source. Each landed file is read back as CSV to confirm the
    copy: Rows is what was written, RowsReadBack what the CSV reader sees.
    """
    feeds = Feeds(spark, feed_dir)
    landing = landing_dir or fresh_run_root(spark, "landing")
    rows = []
    for entry in enabled_sources(feeds.source_config):
        name = entry["SourceTable"]
        if jdbc_url:
            written = extract_jdbc(spark, jdbc_url, name, landing)
        else:
            written = land_csv(read_feed(spark, feed_dir, name), landing, name)
        back = read_csv(spark, f"{landing}/{name}").count()
        rows.append((entry["SourceName"], f"{landing}/{name}", written, back))
    return spark.createDataFrame(rows, "SourceName string, LandingPath string, Rows bigint, RowsReadBack bigint")


# -- silver refresh and the end-to-end batch ---------------------------------------------

SILVER_ENTITIES = ["customers", "cards", "merchants", "transactions", "dates"]


def refresh_silver(spark: SparkSession, wh: Warehouse, as_of=DEFAULT_AS_OF) -> list[tuple[str, int]]:
    """Rebuild the five silver tables from the bronze layer; returns rows written per table.

    The calendar is built from the stored silver transactions, not recomputed from bronze.
    """
    wh.ensure_schema("silver")
    silver = S.Silver(BronzeFeeds(spark, wh), as_of)
    rows = [(S.SILVER_TABLES[e], wh.overwrite(silver.table(e), S.SILVER_TABLES[e])) for e in SILVER_ENTITIES[:-1]]
    dates = S.build_silver_dates(S.StoredSilver(wh).transactions)
    rows.append((S.SILVER_TABLES["dates"], wh.overwrite(dates, S.SILVER_TABLES["dates"])))
    return rows


def silver_refresh(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Rebuild all five silver tables from bronze in one run and report their row counts.

    Lands the feeds in bronze first when the warehouse has no bronze copy yet.
    """
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "silver_refresh"))
    if not all(path_exists(spark, wh.location(t)) for t in BRONZE_TABLES.values()):
        bronze_ingest(spark, feed_dir, wh.root)
    return spark.createDataFrame(refresh_silver(spark, wh, as_of), "TableName string, Rows bigint")


def batch_end_to_end(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """One batch from raw feeds through bronze, silver and gold to the audit; each table's row count.

    Bronze and silver are overwritten, gold tables are created if absent and
    appended once (a rerun on the same warehouse appends nothing), and the
    audit report is stored. Each call without ``warehouse`` runs in a new run
    folder, i.e. from empty gold tables.
    """
    from cardmart.plans import audit as A
    from cardmart.plans import gold as G
    from cardmart.plans.loaded import LoadedWarehouse

    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "batch"))
    wh.ensure_layers("bronze", "silver", "gold")
    bronze = bronze_ingest(spark, feed_dir, wh.root).collect()
    silver_rows = refresh_silver(spark, wh, as_of)
    feeds = BronzeFeeds(spark, wh)
    stored = S.StoredSilver(wh)
    store = G.StarStore(spark, wh.root)
    G.load_silver_batch(spark, feeds, as_of, store=store, silver=stored)
    commit = store.last_commit()
    gold = {t: store.dimension(t, commit) for t in G.DIMENSIONS}
    gold["Dim_Date"] = store.dates(commit)
    gold["Fact_Transactions"] = store.facts(commit)
    report = A.audit_report(spark, LoadedWarehouse(spark, wh.root), as_of)
    wh.overwrite(report, A.REPORT_TABLE)
    counts = [("bronze", name.split(".")[1], int(n)) for name, n in bronze]
    counts += [("silver", name.split(".")[1], int(n)) for name, n in silver_rows]
    gold_counts = {t: df.count() for t, df in gold.items()}
    counts += [("gold", t, gold_counts[t]) for t in ("Dim_Customer", "Dim_Card", "Dim_Merchant", "Dim_Date", "Fact_Transactions")]
    return spark.createDataFrame(counts, "Layer string, TableName string, Rows bigint")



# -- reference SQL ---------------------------------------------------------------------
# DuckDB statements for the row-count reports of the loads, over the feeds and the
# silver relations (see silver.with_silver_sql). Used by the tests.

_BRONZE_COUNTS = [("customers", "cardholders"), ("cards", "cards"), ("merchants", "merchants"),
                  ("transactions", "card_payments")]
_SILVER_COUNTS = [("customers", "silver_customers"), ("cards", "silver_cards"), ("merchants", "silver_merchants"),
                  ("transactions", "silver_transactions"), ("dates", "silver_dates")]
_GOLD_COUNTS = [("Dim_Customer", "silver_customers"), ("Dim_Card", "silver_cards"), ("Dim_Merchant", "silver_merchants"),
                ("Dim_Date", "silver_dates"), ("Fact_Transactions", "silver_transactions")]

BRONZE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT 'bronze.{t}' AS TableName, count(*) AS Rows FROM {src}" for t, src in _BRONZE_COUNTS
)

SILVER_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT 'silver.{t}' AS TableName, count(*) AS Rows FROM {src}" for t, src in _SILVER_COUNTS
)

BATCH_END_TO_END_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS Layer, '{t}' AS TableName, count(*) AS Rows FROM {src}" for t, src in _BRONZE_COUNTS]
    + [f"SELECT 'silver', '{t}', count(*) FROM {src}" for t, src in _SILVER_COUNTS]
    + [f"SELECT 'gold', '{t}', count(*) FROM {src}" for t, src in _GOLD_COUNTS]
)

GOLD_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TableName, count(*) AS NewRows FROM {src}" for t, src in _GOLD_COUNTS
)

LOAD_ROW_METRICS_SQL = " UNION ALL ".join(
    [f"SELECT 1 AS Run, '{t}' AS TableName, count(*) AS RowsWritten FROM {src}" for t, src in _GOLD_COUNTS]
    + [f"SELECT 2, '{t}', 0" for t, _ in _GOLD_COUNTS]
)
