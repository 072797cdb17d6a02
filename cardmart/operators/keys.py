"""Surrogate keys and key bookkeeping.

``assign_dense_keys`` numbers rows ``offset + 1 .. offset + n`` in a total
order without funnelling the data through one partition: the rows are range
partitioned and sorted, each row's position inside its partition is read from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33), and per-partition row counts - one row per partition, so a
bounded, broadcastable table - give each partition its starting offset. The
sorted rows are checkpointed first so both passes see the same partitioning.
The result equals ``offset + ROW_NUMBER() OVER (ORDER BY ...)`` whatever the
input's partitioning or row order, provided the order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.sources.tables import ensure_checkpoint_dir

_POSITION_BITS = 33


def max_key(df: DataFrame, key_col: str) -> Column:
    """High-water mark of a key column as a one-row aggregate, 0 when empty."""
    return F.coalesce(F.max(key_col), F.lit(0)).cast("long")


def max_key_value(df: DataFrame, key_col: str) -> int:
    """The key high-water mark as a Python int (a single aggregated scalar)."""
    return int(df.agg(max_key(df, key_col).alias("m")).first()["m"])


def assign_dense_keys(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    key_col: str,
    offset: int = 0,
    checkpoint_root: str | None = None,
    global_order: bool = True,
) -> DataFrame:
    """Add ``key_col`` = ``offset`` + 1 .. ``offset`` + n, one distinct key per row.

    With ``global_order`` the keys follow ``order_cols`` across the whole
    input (a range-partitioned sort, which samples its input first). Without
    it, rows are hash partitioned on ``order_cols`` and numbered in that order
    within each partition: still dense, distinct and repeatable for the same
    input and partition count, with one shuffle and no sampling pass.

    If ``df`` already has ``key_col``, rows with a key keep it and only the
    rows whose key is null are numbered (they are sorted ahead of the others,
    so their positions are 1 .. m).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root or spark.conf.get("spark.sql.warehouse.dir"))
    base = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    has_keys = key_col in df.columns
    order = ([F.col(key_col).isNotNull().asc()] if has_keys else []) + base
    arranged = df.orderBy(*order) if global_order else df.repartition(*base).sortWithinPartitions(*order)
    positioned = arranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    positioned = positioned.withColumns(
        {
            "_part": F.shiftright(F.col("_row_id"), _POSITION_BITS),
            "_pos": F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    # One row per partition: a size bounded by the partition count, not the data.
    needs_key = F.col(key_col).isNull() if has_keys else F.lit(True)
    starts = positioned.groupBy("_part").agg(F.count_if(needs_key).alias("_n"))
    starts = starts.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    keyed = positioned.join(F.broadcast(starts.select("_part", "_start")), "_part")
    numbered = (F.lit(offset) + F.col("_start") + F.col("_pos") + 1).cast("long")
    keyed = keyed.withColumn(key_col, F.coalesce(F.col(key_col), numbered) if has_keys else numbered)
    return keyed.drop("_row_id", "_part", "_pos", "_start")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with their row count (null keys ignored)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("Rows")).filter("Rows > 1")
