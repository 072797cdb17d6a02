"""Table sinks for the bronze, silver and gold layers.

Tables are Parquet folders under a warehouse root (``<root>/<layer>.db/<table>``).
Every write goes to the table's folder and then registers (or repoints) the
catalog name ``<layer>.<table>`` at it, so SQL users see the latest write,
while the pipeline itself always reads its state back by location - a second
warehouse root in the same session never reads the first one's tables.
The root defaults to the session's ``spark.sql.warehouse.dir``.

Writes report the rows they wrote, measured with ``DataFrame.observe`` during
the write itself rather than by recounting the table afterwards.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_observation_ids = itertools.count()


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """The session's checkpoint folder; only when none is configured, one under the warehouse root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = fallback_root.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return target


def fresh_run_root(spark: SparkSession, label: str) -> str:
    """A new, empty warehouse root under the session's warehouse, for a load that must start from empty."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed DataFrame with no rows, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the storage's Hadoop file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def _observed_write(df: DataFrame, path: str, mode: str, metric: Column | None, partition_by=None) -> int:
    obs = Observation(f"rows_written_{next(_observation_ids)}")
    writer = df.observe(obs, (metric if metric is not None else F.count(F.lit(1))).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


class Warehouse:
    """The layer tables under one storage root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    # -- naming -----------------------------------------------------------
    def location(self, name: str) -> str:
        schema, table = name.split(".")
        return f"{self.root}/{schema}.db/{table}"

    def ensure_schema(self, schema: str) -> None:
        """Create the namespace if it does not exist; an existing one is left as is."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self.root}/{schema}.db'")

    def ensure_layers(self, *schemas: str) -> None:
        for schema in schemas or ("bronze", "silver", "gold"):
            self.ensure_schema(schema)

    def point_to(self, name: str, path: str) -> None:
        """Register ``name`` in the catalog at ``path``, repointing it if it exists.

        An existing name keeps its columns and partitioning when only its
        location changes, so one of another shape is registered anew. The
        tables are external: their files stay.
        """
        self.ensure_schema(name.split(".")[0])
        self._drop_other(name, "VIEW")
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).dtypes == self.spark.read.parquet(path).dtypes:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def _drop_other(self, name: str, kind: str) -> None:
        """Free a name that stands for a view, or with ``kind`` TABLE, for a table; a table's files stay."""
        if self.spark.catalog.tableExists(name) and (self.spark.catalog.getTable(name).tableType == "VIEW") == (kind == "VIEW"):
            self.spark.sql(f"DROP {kind} {name}")

    def define_view(self, name: str, query: str) -> None:
        """Let ``name`` stand for a query over other tables."""
        self.ensure_schema(name.split(".")[0])
        self._drop_other(name, "TABLE")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    # -- plain tables -----------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, count_expr: Column | None = None) -> int:
        """Replace the table's contents; returns the rows written."""
        rows = _observed_write(df, self.location(name), "overwrite", count_expr)
        self.point_to(name, self.location(name))
        return rows

    def append(self, df: DataFrame, name: str, count_expr: Column | None = None) -> int:
        """Add rows to the table, creating it when absent; returns the rows written.

        Rows are appended in the table's declared shape: columns are matched
        by name, reordered and cast to the existing schema.
        """
        if self.exists(name):
            df = df.to(self.read(name).schema)
        rows = _observed_write(df, self.location(name), "append", count_expr)
        self.point_to(name, self.location(name))
        return rows

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.location(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """The table, or an empty frame of the given schema when it was never written."""
        return self.read(name) if self.exists(name) else empty_frame(self.spark, schema)

    # -- versioned tables -------------------------------------------------
    def snapshot_location(self, name: str, version: int) -> str:
        return f"{self.location(name)}/v={int(version):06d}"

    def publish_snapshot(
        self, df: DataFrame, name: str, version: int, count_expr: Column | None = None, register: bool = True
    ):
        """Write ``df`` as snapshot ``version`` of ``name`` and, unless ``register`` is off, point the catalog at it.

        Snapshots are immutable once their load is committed; one left by an
        interrupted run is rewritten by the retry. Returns the written snapshot
        (read back from storage, so its lineage is cut) and the value of
        ``count_expr`` (default: rows) observed during the write.
        """
        path = self.snapshot_location(name, version)
        rows = _observed_write(df, path, "overwrite", count_expr)
        if register:
            self.point_to(name, path)
        return self.spark.read.parquet(path), rows

    def read_snapshot(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_location(name, version))

    # -- batch-partitioned append-only tables -----------------------------
    def batch_location(self, name: str, batch: int) -> str:
        return f"{self.location(name)}/Batch={int(batch)}"

    def write_batch(self, df: DataFrame, name: str, batch: int, count_expr: Column | None = None) -> int:
        """Write the rows one load batch appends, as partition ``Batch=<batch>``.

        Rewriting the same batch replaces only that partition, so a retried
        batch never duplicates rows. Readers take batches up to the last
        committed one (see :meth:`read_batches`).
        """
        return _observed_write(df, self.batch_location(name, batch), "overwrite", count_expr)

    def read_batch(self, name: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(self.batch_location(name, batch))

    def read_batches(self, name: str, through_batch: int | None, schema=None, without: Sequence[int] = (), keep_batch=False) -> DataFrame:
        """Rows of batches ``<= through_batch`` but those in ``without``; empty (with ``schema``) before the first commit."""
        if through_batch is None:
            return empty_frame(self.spark, schema)
        df = self.spark.read.option("basePath", self.location(name)).parquet(self.location(name))
        df = df.filter((F.col("Batch") <= int(through_batch)) & ~F.col("Batch").isin(*without))
        return df if keep_batch else df.drop("Batch")

    def rewrite_batches(self, df: DataFrame, name: str) -> None:
        """Write rows as the batches that their column ``Batch`` names, replacing these batches alone."""
        df.write.partitionBy("Batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.location(name))

    def register_batches(self, name: str, registered_as: str | None = None) -> None:
        """Expose all partitions of a table in the catalog, under its own name unless another is given."""
        registered_as = registered_as or name
        if self.spark.catalog.tableExists(registered_as):
            # Partitions known from another location would stay; the files of a dropped external table do too.
            known = self.spark.sql(f"DESCRIBE TABLE EXTENDED {registered_as}").filter("col_name = 'Location'").first()
            if known and not known["data_type"].endswith(self.location(name).split(":", 1)[-1]):
                self.spark.sql(f"DROP TABLE {registered_as}")
        self.point_to(registered_as, self.location(name))
        self.spark.sql(f"ALTER TABLE {registered_as} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(registered_as)
