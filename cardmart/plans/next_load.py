"""Going on with a star that another loader left.

The star is taken over once: its tables become the first committed batch of a
:class:`~cardmart.plans.gold.StarStore`, faults included. From then on loads
append to it like to any other, with the same log and the same way to restart.
Its dimensions are merged version by version, as they may hold members with
several current versions or none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.operators.keys import max_key_value
from cardmart.operators.merge import merge_batch
from cardmart.plans import gold as G
from cardmart.plans.batches import run_concurrently
from cardmart.plans.silver import SILVER_TABLES, Silver, StoredSilver
from cardmart.plans.star import FACTS, MEMBER_OF, Star, read_star
from cardmart.plans.stored_star import member_versions
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import Warehouse, fresh_run_root


def as_day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def take_over(store: G.StarStore, star: Star) -> None:
    """Copy the tables of ``star`` into an empty store and commit them; a store with commits is left as it is."""
    G.ensure_star_tables(store)
    if store.last_commit():
        return
    facts = star.facts.withColumns({"LoadedOn": F.lit(None), "Awaits": F.lit(None)})
    tasks = {table: lambda table=table: store.wh.publish_snapshot(star[table].select(*G.DIMENSIONS[table].columns), store.name(table), 1, register=False)
             for table in G.DIMENSIONS}
    for table, rows, schema in ((FACTS, facts, G.FACT_SCHEMA), ("Dim_Date", star["Dim_Date"], G.DATE_SCHEMA)):
        typed = rows.select(*[F.col(field.name).cast(field.dataType) for field in schema])
        tasks[table] = lambda typed=typed, table=table: store.wh.write_batch(typed, store.name(table), 1)
    run_concurrently(tasks, max_workers=5)
    last = member_versions(star).agg(F.max("StartDate")).first()[0]
    store.commit(1, last or dt.date.min)


def merged_dimensions(star: Star, silver, as_of, store: G.StarStore, batch: int) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The dimensions of ``star`` after the cleansed rows at ``as_of``, written as snapshot ``batch``, and their new rows."""
    rows = {"Dim_Customer": silver.customers, "Dim_Card": silver.cards, "Dim_Merchant": silver.merchants}

    def merge(table: str) -> tuple[DataFrame, int]:
        spec = G.DIMENSIONS[table]
        before = F.col(spec.surrogate_key) <= max_key_value(star[table], spec.surrogate_key)
        merged = merge_batch(star[table], rows[table], spec, as_of)
        return store.wh.publish_snapshot(merged, store.name(table), batch, F.count_if(~before), register=False)

    written = run_concurrently({table: lambda table=table: merge(table) for table in rows})
    return {t: dim for t, (dim, _) in written.items()}, {t: n for t, (_, n) in written.items()}


def bind_current_versions(payments: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``payments`` with the key of each member's current version, the greatest if there are several, null if none."""
    for table, spec in G.DIMENSIONS.items():
        current = dims[table].filter("IsCurrent").groupBy(spec.natural_key).agg(F.max(spec.surrogate_key).alias(spec.surrogate_key))
        payments = payments.join(current, spec.natural_key, "left")
    return payments


def load_next(store: G.StarStore, silver, as_of) -> G.BatchResult:
    """Update the dimensions from the cleansed tables at ``as_of``, then append the transactions and dates not loaded yet.

    New facts are numbered above the greatest key so far. Their keys are
    distinct but leave gaps, so they are written straight from the joins.
    """
    prev, day = store.last_commit(), as_day(as_of)
    batch, star = prev.batch + 1, store.star()
    dims, new_rows = merged_dimensions(star, silver, as_of, store, batch)

    new = silver.transactions.join(star.facts.select("TransactionID"), "TransactionID", "left_anti")
    after = max_key_value(star.facts, "TransactionKey") + 1
    facts = bind_current_versions(new, dims).withColumns({
        "TransactionKey": F.monotonically_increasing_id() + after, "DateKey": R.date_key("TransactionDate"),
        "LoadedOn": F.lit(day), "Awaits": G.awaited_members()})
    new_rows[FACTS] = store.wh.write_batch(facts.select(*G.FACT_STORED_COLUMNS), store.name(FACTS), batch)
    dates = silver.dates.join(star["Dim_Date"].select("DateKey"), "DateKey", "left_anti")
    new_rows["Dim_Date"] = store.wh.write_batch(dates, store.name("Dim_Date"), batch)
    store.commit(batch, max(day, prev.through_day))
    return G.BatchResult(batch, new_rows)


def stored_silver(feeds: Feeds, as_of, wh: Warehouse) -> StoredSilver:
    """The feeds cleansed at ``as_of`` and stored, as a load reads the transactions several times."""
    silver = Silver(feeds, as_of)
    for entity in ("customers", "cards", "merchants", "transactions"):
        wh.overwrite(silver.table(entity), SILVER_TABLES[entity])
    stored = StoredSilver(wh)
    wh.overwrite(G.S.build_silver_dates(stored.transactions), SILVER_TABLES["dates"])
    return stored


def stored_dimensions_update(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Bring the stored dimensions up to date with the cleansed feeds, keeping their history and keys; every version."""
    store = G.StarStore(spark, warehouse or fresh_run_root(spark, "dimensions_update"))
    star = read_star(spark, folder)
    dims, _ = merged_dimensions(star, Silver(Feeds(spark, folder), as_of), as_of, store, 1)
    return member_versions(Star(dims, {table: table for table in MEMBER_OF})).select(
        "Dimension", "MemberKey", "MemberID", "StartDate", "EndDate", "IsCurrent")


def warehouse_next_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Go on with the stored star from the newest feeds: dimensions first, then new facts and dates. Returns the new facts."""
    store = G.StarStore(spark, warehouse or fresh_run_root(spark, "next_load"))
    take_over(store, read_star(spark, folder))
    result = load_next(store, stored_silver(Feeds(spark, folder), as_of, store.wh), as_of)
    return store.wh.read_batch(store.name(FACTS), result.batch).select(*G.FACT_COLUMNS).withColumn("DateKey", F.col("DateKey").cast("long"))
