"""Point-in-time lookup of Type 2 versions.

Binding an event to "the version valid at time t" is a range condition
(``StartDate <= t < EndDate``). Joining every event to every version of its
key would pair a hot key's events with all of its versions. Instead each key's
versions are collected into one row (as many as the member changed, whatever
the number of events), and the events are joined to that row by key: one
shuffle of the events, without pairs. Adaptive execution splits the events of a
hot key over several tasks, or sends the versions to the events if they are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def versions_by_key(versions: DataFrame, key: str, value_cols: Sequence[str], start_col: str, end_col: str) -> DataFrame:
    """Each key's versions in ``_versions``, by start; of two with one start, the one that ends later comes last."""
    version = F.struct(
        F.col(start_col).alias("start"), F.col(end_col).isNull().alias("open"), F.col(end_col).alias("end"), *[F.col(c) for c in value_cols]
    )
    return versions.groupBy(key).agg(F.array_sort(F.collect_list(version)).alias("_versions"))


def attach_versions(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    value_cols: Sequence[str],
    start_col: str = "StartDate",
    end_col: str = "EndDate",
    prefix: str = "",
) -> DataFrame:
    """``events`` with the ``value_cols`` (each prefixed with ``prefix``) of the version with start <= at < end (or open end).

    They are null where no version covers the event.
    """
    started = F.filter("_versions", lambda v: v["start"].isNull() | (v["start"] <= F.col(at)))
    joined = events.join(versions_by_key(versions, key, value_cols, start_col, end_col), key, "left")
    found = joined.withColumn("_last", F.try_element_at(started, F.lit(-1))).drop("_versions")
    covers = F.col("_last.open") | (F.col(at) < F.col("_last.end"))
    return found.withColumns({prefix + c: F.when(covers, F.col(f"_last.{c}")) for c in value_cols}).drop("_last")
