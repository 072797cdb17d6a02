"""What reports and checks read: a folder of feeds, or the tables of a loaded warehouse.

From a folder, the cleansed tables and the dimension histories are computed on
the way, which suits a single report. A warehouse has them stored, so a report
costs a scan of the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans import gold as G
from cardmart.plans.bronze import BronzeFeeds
from cardmart.plans.silver import Silver, StoredSilver
from cardmart.plans.star import Star
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import Warehouse


class LoadedWarehouse:
    """The bronze, silver and gold tables that earlier loads left under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.wh = spark, Warehouse(spark, root)
        self.silver, self.store = StoredSilver(self.wh), G.StarStore(spark, self.wh.root)

    @property
    def feeds(self) -> Feeds:
        return BronzeFeeds(self.spark, self.wh)

    @property
    def star(self) -> Star:
        return self.store.star()


Source = str | LoadedWarehouse


def feeds_of(spark: SparkSession, source: Source) -> Feeds:
    return source.feeds if isinstance(source, LoadedWarehouse) else Feeds(spark, source)


def silver_of(spark: SparkSession, source: Source, as_of) -> Silver | StoredSilver:
    """The cleansed tables: those stored, or those of a folder's feeds at ``as_of``."""
    return source.silver if isinstance(source, LoadedWarehouse) else Silver(Feeds(spark, source), as_of)


def dimensions_of(spark: SparkSession, source: Source, *tables: str) -> dict[str, DataFrame]:
    """Some Type 2 dimensions: those stored, or those that replaying a folder's exports gives."""
    if isinstance(source, LoadedWarehouse):
        star = source.star
        return {table: star[table] for table in tables}
    batches = G.daily_dimension_batches(Feeds(spark, source))
    return G.run_concurrently({table: lambda table=table: G.replay_dimension(spark, batches[table], table) for table in tables})
