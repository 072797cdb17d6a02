"""The dashboard's report tables, refreshed from a stored star in one run.

The facts are read once. They are summed by their surrogate keys first, one
grouping set for each combination of keys that a report needs, so what is
joined with the dimensions is a row per key and not per fact. A merchant with a
tenth of all payments is summed within each task before anything is shuffled.
Sums add up, so sums of newly loaded facts can be added to stored ones later.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import rules as R
from cardmart.plans.marts import standard_measures
from cardmart.plans.star import DIMENSION_OF, Star, read_star
from cardmart.sources.tables import Warehouse, fresh_run_root


@dataclass(frozen=True)
class Report:
    """A report's name, the fact columns it is summed by first, and the star's columns it groups by."""

    name: str
    keys: tuple[str, ...]
    groups: tuple[str, ...]


REPORTS = [
    Report("kpis", (), ()),
    Report("revenue_trend", ("DateKey",), ("Year", "Month")),
    Report("customer_segments", ("CustomerKey", "CardKey"), ("AgeGroup", "CardTier")),
    Report("fraud_patterns", ("MerchantKey", "Channel"), ("RiskLevel", "Channel")),
    Report("merchant_performance", ("MerchantKey", "Channel"), ("MerchantID", "MerchantCategory")),
    Report("spend_categories", ("SpendCategory",), ("SpendCategory",)),
    Report("weekend_trends", ("DateKey",), ("IsWeekend", "WeekDay")),
]
KEY_SETS = list(dict.fromkeys(report.keys for report in REPORTS))
KEYS = list(dict.fromkeys(key for keys in KEY_SETS for key in keys))
SUMS = ["Transactions", "TotalAmount", "FraudCount"]


def sums_by_keys(facts: DataFrame) -> DataFrame:
    """``KeySet`` (a place in ``KEY_SETS``), the keys and the sums of the facts that share them."""
    # Each bit of the grouping id stands for a key that a set leaves out.
    ids = {sum(1 << (len(KEYS) - 1 - i) for i, key in enumerate(KEYS) if key not in keys): at for at, keys in enumerate(KEY_SETS)}
    number = reduce(lambda chain, item: chain.when(F.grouping_id() == item[0], item[1]), list(ids.items())[1:],
                    F.when(F.grouping_id() == next(iter(ids)), next(iter(ids.values()))))
    return facts.groupingSets([[F.col(k) for k in keys] for keys in KEY_SETS], *KEYS).agg(
        number.alias("KeySet"), *standard_measures()).select("KeySet", *KEYS, *SUMS)


def with_attributes(sums: DataFrame, star: Star, keys: tuple[str, ...]) -> DataFrame:
    """``sums`` with the columns of the dimension rows that ``keys`` name; null where there is none."""
    wanted = {group for report in REPORTS for group in report.groups} - set(KEYS)
    for key in keys:
        if key in DIMENSION_OF:
            dimension = star[DIMENSION_OF[key]]
            sums = sums.join(dimension.select(key, *[c for c in dimension.columns if c in wanted]), key, "left")
    return sums


def report_rows(sums: DataFrame, star: Star, report: Report) -> DataFrame:
    """One report: its groups as text, null where it has fewer than two, and the measures."""
    of_set = sums.filter(F.col("KeySet") == KEY_SETS.index(report.keys)).select(*report.keys, *SUMS)
    groups = [F.col(c).cast("string") for c in report.groups] + [F.lit(None).cast("string")] * (2 - len(report.groups))
    rows = with_attributes(of_set, star, report.keys).groupBy(groups[0].alias("Group1"), groups[1].alias("Group2")).agg(
        *[F.sum(c).alias(c) for c in SUMS])
    return rows.select(
        F.lit(report.name).alias("Report"), "Group1", "Group2", "Transactions", F.col("TotalAmount").cast("decimal(28,2)"),
        "FraudCount", R.rate_pct(F.col("FraudCount"), F.col("Transactions")).alias("FraudRatePct"))


def refresh_reports(star: Star, wh: Warehouse) -> DataFrame:
    """Write every report of ``star`` as a table ``gold.report_<name>``; returns all their rows.

    The sums by key are stored as ``gold.report_sums``. A star without facts gives empty reports.
    """
    wh.overwrite(sums_by_keys(star.facts), "gold.report_sums")
    sums = wh.read("gold.report_sums")
    for report in REPORTS:
        wh.overwrite(report_rows(sums, star, report).coalesce(1), f"gold.report_{report.name}")
    return reduce(DataFrame.unionByName, [wh.read(f"gold.report_{report.name}") for report in REPORTS])


def dashboard_refresh(spark: SparkSession, star_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the dashboard's seven report tables from the stored star: value and fraud by each report's groups."""
    return refresh_reports(read_star(spark, star_dir), Warehouse(spark, warehouse or fresh_run_root(spark, "dashboard")))


#: The reports as one statement over the stored tables.
DASHBOARD_SQL = """
WITH facts AS (
  SELECT f.*, c.AgeGroup, k.CardTier, m.RiskLevel, m.MerchantID, m.MerchantCategory, d.Year, d.Month, d.IsWeekend, d.WeekDay
  FROM stored_fact_transactions f
  LEFT JOIN stored_dim_customer c USING (CustomerKey) LEFT JOIN stored_dim_card k USING (CardKey)
  LEFT JOIN stored_dim_merchant m USING (MerchantKey) LEFT JOIN stored_dim_date d USING (DateKey)
), grouped AS (
  SELECT 'kpis' AS Report, NULL::VARCHAR AS Group1, NULL::VARCHAR AS Group2, Amount, IsFraud FROM facts
  UNION ALL SELECT 'revenue_trend', Year::VARCHAR, Month::VARCHAR, Amount, IsFraud FROM facts
  UNION ALL SELECT 'customer_segments', AgeGroup, CardTier, Amount, IsFraud FROM facts
  UNION ALL SELECT 'fraud_patterns', RiskLevel, Channel, Amount, IsFraud FROM facts
  UNION ALL SELECT 'merchant_performance', MerchantID, MerchantCategory, Amount, IsFraud FROM facts
  UNION ALL SELECT 'spend_categories', SpendCategory, NULL, Amount, IsFraud FROM facts
  UNION ALL SELECT 'weekend_trends', IsWeekend::VARCHAR, WeekDay, Amount, IsFraud FROM facts
)
SELECT Report, Group1, Group2, count(*) AS Transactions, sum(Amount) AS TotalAmount,
       count(*) FILTER (IsFraud) AS FraudCount, floor(count(*) FILTER (IsFraud) * 10000::HUGEINT / count(*) + 0.5) / 100 AS FraudRatePct
FROM grouped GROUP BY ALL
"""
