"""Data-quality checks: each check is a violation count that passes at 0.

All checks on one table are computed by a single aggregation over that table
(one scan, partial aggregation per task), then unpivoted into one report row
per check: ``Category, TableName, CheckName, Violations, Status``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["Category", "TableName", "CheckName", "Violations", "Status"]


@dataclass(frozen=True)
class Check:
    category: str
    name: str
    violations: Column  # an aggregate expression giving the violation count


def not_null(col: str) -> Check:
    return Check("null", f"not_null_{col}", F.count_if(F.col(col).isNull()))


def unique(col: str) -> Check:
    """Rows minus distinct non-null values, so each null key counts as a duplicate."""
    return Check("duplicate", f"unique_{col}", F.count(F.lit(1)) - F.count_distinct(F.col(col)))


def rule(category: str, name: str, violated: Column) -> Check:
    """Rows for which ``violated`` is true (null counts as no violation)."""
    return Check(category, name, F.count_if(F.coalesce(violated, F.lit(False))))


def run_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """One report row per check of ``table``."""
    agg = df.agg(*[c.violations.cast("long").alias(f"_v{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(c.category).alias("Category"), F.lit(c.name).alias("CheckName"),
                     F.col(f"_v{i}").alias("Violations"))
            for i, c in enumerate(checks)
        ]
    )
    return with_status(
        agg.select(F.explode(rows).alias("r")).select(
            "r.Category", F.lit(table).alias("TableName"), "r.CheckName", "r.Violations"
        )
    )


def with_status(report: DataFrame) -> DataFrame:
    status = F.when(F.col("Violations") == 0, "PASS").otherwise("FAIL")
    return report.withColumn("Status", status).select(*REPORT_COLUMNS)


def single_current(dim: DataFrame, key: str, table: str, category: str = "scd") -> DataFrame:
    """Members with more than one current version (members with none are not counted)."""
    per_key = dim.filter(F.col("IsCurrent")).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return run_checks(per_key, table, [Check(category, "single_current", F.count_if(F.col("_n") > 1))])


def validity_checks(category: str = "scd") -> list[Check]:
    """Versions whose end date contradicts their current flag."""
    return [
        rule(category, "expired_has_end_date", ~F.col("IsCurrent") & F.col("EndDate").isNull()),
        rule(category, "current_has_no_end_date", F.col("IsCurrent") & F.col("EndDate").isNotNull()),
    ]
