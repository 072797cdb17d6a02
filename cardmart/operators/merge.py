"""Merging one batch into a Type 2 dimension that another loader wrote.

A dimension built here has one current version per member at most, so its
batches can be folded per member (see :mod:`cardmart.operators.scd`). A
dimension from elsewhere may have members with two current versions, with none,
or with end dates that contradict the flag. Here every stored version is judged
by itself, and whatever the batch doesn't change stays as it was stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.parsing import as_date_col
from cardmart.operators.keys import assign_dense_keys, max_key_value
from cardmart.operators.scd import Scd2Spec


def differs(old: str, new: str, columns: tuple[str, ...]) -> Column:
    """Whether a column of the struct ``old`` has another value in the struct ``new``; null on either side is no change."""
    unequal = [F.coalesce(F.col(f"{old}.{c}") != F.col(f"{new}.{c}"), F.lit(False)) for c in columns]
    return reduce(Column.__or__, unequal)


def merge_batch(stored: DataFrame, batch: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """The versions of ``stored`` after one batch (a row per member) dated ``as_of``.

    Every current version that differs from its member's batch row in a tracked
    column closes. Members of the batch left without a current version open
    one, with keys above the greatest stored one in the order of their natural
    keys. Merging the same batch again changes nothing.
    """
    day, member = as_date_col(as_of), spec.natural_key
    stored = stored.select(*spec.columns)
    current = F.coalesce("IsCurrent", F.lit(False))
    tracked = F.struct(*spec.tracked)
    compared = stored.filter(current).withColumn("_old", tracked).join(batch.select(member, tracked.alias("_new")), member, "left")
    judged = compared.withColumn("_closes", F.col("_new").isNotNull() & differs("_old", "_new", spec.tracked))
    after = judged.select(
        *[c for c in spec.columns if c not in ("EndDate", "IsCurrent")],
        F.when(F.col("_closes"), day).otherwise(F.col("EndDate")).alias("EndDate"), (~F.col("_closes")).alias("IsCurrent"))

    types = dict(stored.dtypes)
    missing = batch.join(judged.filter("NOT _closes").select(member), member, "left_anti")
    opened = missing.select(
        *[F.col(c).cast(types[c]).alias(c) for c in (member, *spec.attributes)],
        day.alias("StartDate"), F.lit(None).cast("date").alias("EndDate"), F.lit(True).alias("IsCurrent"))
    keyed = assign_dense_keys(opened, [member], spec.surrogate_key, max_key_value(stored, spec.surrogate_key))
    return stored.filter(~current).unionByName(after).unionByName(keyed)
