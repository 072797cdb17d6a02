"""Reading the corpus tables and storing intermediate results.

Intermediate results are written as Parquet under the session's checkpoint
folder, which every executor can reach, and read back from there. This cuts
their lineage: a lost executor costs its running tasks, never the stages
before the last write. Each write takes a new folder of its own.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: the space and the ASCII controls from tab to carriage return.
WORD_BREAKS = " \t\n\x0b\f\r"

#: Rows up to which a stored table of a few numbers per row is broadcast: some 32 MB.
BROADCAST_ROWS = 1_000_000


def let_workers_import(spark: SparkSession) -> None:
    """Python workers look for this package where the driver found it, besides their own path."""
    environment, home = spark.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in known:
        environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, known)])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the warehouse is set only where none is configured."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        )
    return context.getCheckpointDir()


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new folder and read back. Long texts take much less room with ``zstd``."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """A table of a few numbers per row, to be broadcast if its counted rows allow it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
