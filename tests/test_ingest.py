"""Bronze ingestion, configuration-driven landing, CSV landing and the silver refresh."""

import pytest

from cardmart.plans import bronze as B
from cardmart.plans import silver as S
from cardmart.sources.feeds import BRONZE_TABLES, Feeds
from cardmart.sources.tables import Warehouse

FEEDS = ["cardholders", "cards", "merchants", "card_payments"]


def test_bronze_keeps_every_row_as_text(spark, odd, warehouse):
    report = {r.TableName: r.Rows for r in B.bronze_ingest(spark, odd, warehouse).collect()}
    wh = Warehouse(spark, warehouse)
    for feed in FEEDS:
        raw = spark.read.parquet(f"{odd}/{feed}.parquet")
        table = wh.read(BRONZE_TABLES[feed])
        assert report[BRONZE_TABLES[feed]] == raw.count() == table.count()
        assert dict(table.dtypes)["LoadDate"] == "timestamp"
        assert table.select("LoadDate").distinct().count() == 1
        assert all(t == "string" for c, t in table.dtypes if c != "LoadDate")
        restored = B.bronze_feeds(wh)[feed]
        assert restored.exceptAll(raw).count() == 0 and raw.exceptAll(restored).count() == 0


def test_config_driven_ingest_skips_disabled_entries(spark, sf001, warehouse):
    rows = B.config_driven_ingest(spark, sf001, warehouse).collect()
    config = spark.read.parquet(f"{sf001}/source_config.parquet")
    enabled = config.filter("IsEnabled").orderBy("LoadOrder", "SourceID").collect()
    assert [r.SourceName for r in rows] == [e.SourceName for e in enabled]
    for r in rows:
        assert r.Rows == spark.read.parquet(f"{sf001}/{r.SourceName}.parquet").count()


def test_config_driven_ingest_fails_on_missing_enabled_source(spark, sf001, warehouse, tmp_path):
    # A made-up configuration naming a table that does not exist.
    folder = tmp_path / "feeds"
    folder.mkdir()
    spark.read.parquet(f"{sf001}/cards.parquet").write.parquet(str(folder / "cards.parquet"))
    spark.createDataFrame(
        [(1, "cards", "cards", "bronze.cards", "CardID", True, 1),
         (2, "ghost", "ghost_table", "bronze.ghost", "GhostID", True, 2)],
        "SourceID long, SourceName string, SourceTable string, TargetTable string, KeyColumn string, "
        "IsEnabled boolean, LoadOrder int",
    ).write.parquet(str(folder / "source_config.parquet"))
    with pytest.raises(Exception):
        B.config_driven_ingest(spark, str(folder), warehouse)


def test_csv_landing_round_trip(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    report = B.jdbc_source_extract(spark, sf001, landing_dir=landing).collect()
    assert report and all(r.Rows == r.RowsReadBack for r in report)
    for feed in FEEDS:
        raw = spark.read.parquet(f"{sf001}/{feed}.parquet")
        csv = Feeds(spark, landing, fmt="csv").table(feed)
        assert csv.count() == raw.count()


def test_landed_csv_is_exact(spark, odd, tmp_path):
    """Padded, empty and null texts come back as they were."""
    made = spark.createDataFrame([(" a\t", "", None), ('say "x", y', None, "\\"), (None, None, "N/A")], "a string, b string, c string")
    tables = {"made": made} | {feed: spark.read.parquet(f"{odd}/{feed}.parquet") for feed in FEEDS}
    for name, raw in tables.items():
        assert B.land_csv(raw, str(tmp_path), name) == raw.count()
        back = B.read_csv(spark, f"{tmp_path}/{name}")
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0, name


def test_silver_refresh_equals_silver_builders(spark, odd, warehouse):
    counts = {r.TableName: r.Rows for r in B.silver_refresh(spark, odd, warehouse=warehouse).collect()}
    silver = S.Silver(Feeds(spark, odd))
    wh = Warehouse(spark, warehouse)
    for entity, table in S.SILVER_TABLES.items():
        built = silver.table(entity)
        stored = wh.read(table)
        assert counts[table] == built.count()
        assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0
