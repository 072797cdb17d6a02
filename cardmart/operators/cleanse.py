"""Row-level cleansing operators: required keys and one survivor per key.

Survivor selection is a ranked window with a limit of one per key, which Spark
plans as a partial ``WindowGroupLimit`` on the map side before the shuffle and
a final one after it. A key that holds a large share of the rows is therefore
cut down to one row per map task before it is shuffled to a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null (empty text is not null)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond) if cond is not None else df


def first_null_column(cols: Sequence[str]) -> Column:
    """Name of the first null column among ``cols`` in order, else null."""
    expr = None
    for c in reversed(cols):
        expr = F.when(F.col(c).isNull(), F.lit(c)) if expr is None else F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def survivor_order(df: DataFrame, keys: Sequence[str], order_col: str = "LoadDate", latest: bool = True) -> list[Column]:
    """Total order used to pick a survivor within a key.

    The ``order_col`` decides first (greatest when ``latest``, else least);
    ties go to the least remaining columns compared left to right as text,
    nulls first, so the choice never depends on partitioning or file order.
    """
    primary = F.col(order_col).desc_nulls_last() if latest else F.col(order_col).asc_nulls_first()
    rest = [c for c in df.columns if c not in set(keys) | {order_col}]
    return [primary] + [F.col(c).cast("string").asc_nulls_first() for c in rest]


def keep_survivor(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "LoadDate",
    latest: bool = True,
    copies_col: str | None = None,
) -> DataFrame:
    """One row per key: the first under :func:`survivor_order`.

    With ``copies_col`` the survivor also carries how many rows its key had;
    that count is a partially aggregated ``groupBy`` joined back one row per
    key, so it does not hold a hot key's rows in one window buffer.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*survivor_order(df, keys, order_col, latest))
    survivors = (
        df.withColumn("_survivor_rank", F.row_number().over(w))
        .filter(F.col("_survivor_rank") == 1)
        .drop("_survivor_rank")
    )
    if not copies_col:
        return survivors
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_col))
    return survivors.join(copies, on=[survivors[k].eqNullSafe(copies[k]) for k in keys]).drop(
        *[copies[k] for k in keys]
    )
