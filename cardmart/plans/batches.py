"""Export days and the batches of days that loads are split into."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.parsing import parse_date


def export_day(col: str = "LoadDate") -> Column:
    """The export day of a feed row: the date in the first ten characters of its load time."""
    return parse_date(F.substring(F.col(col), 1, 10))


def with_export_day(feed: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Feed rows with their export day in ``_day``, optionally limited to ``first`` .. ``last``.

    Load times sort as text, so the limits also hold for ``LoadDate`` itself,
    where the scan can skip what lies outside them.
    """
    df = feed.withColumn("_day", export_day())
    if first is not None:
        df = df.filter((F.col("LoadDate") >= F.lit(first.isoformat())) & (F.col("_day") >= F.lit(first)))
    if last is not None:
        after = (last + dt.timedelta(days=1)).isoformat()
        df = df.filter((F.col("LoadDate") < F.lit(after)) & (F.col("_day") <= F.lit(last)))
    return df


def batch_windows(first: dt.date, last: dt.date, days_per_batch: int | None) -> list[tuple[dt.date, dt.date]]:
    """Consecutive export-day windows covering ``first`` .. ``last``; one window when unbatched."""
    if first is None or last is None:
        return []
    if days_per_batch is None:
        return [(first, last)] if first <= last else []
    windows, lo = [], first
    while lo <= last:
        hi = min(last, lo + dt.timedelta(days=days_per_batch - 1))
        windows.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return windows


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent driver-side job submissions at the same time; returns each task's result.

    Spark schedules jobs submitted from several threads side by side, so
    independent loads (the three dimensions of a batch) share the cluster
    instead of queueing behind each other. ``tasks`` maps a name to a
    function of no arguments.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
