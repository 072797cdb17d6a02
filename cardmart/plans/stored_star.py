"""Checks and repairs of a gold star as it is stored.

A load that stopped between two writes, or ran twice, leaves faults that a
fresh build never shows: members without a current version or with two, end
dates missing or left over, and facts whose keys lead nowhere. These jobs read
the stored dimension and fact tables themselves, never the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.operators.quality import Check, run_checks
from cardmart.plans.star import DIMENSION_OF, FACTS, KEY_OF, MEMBER_OF, Star, read_star
from cardmart.sources.tables import Warehouse, fresh_run_root


def member_versions(star: Star) -> DataFrame:
    """The versions of all three dimensions under common column names."""
    return reduce(DataFrame.unionByName, [
        star[name].select(
            F.lit(name).alias("Dimension"), F.col(KEY_OF[name]).alias("MemberKey"), F.col(member).alias("MemberID"),
            "StartDate", "EndDate", "IsCurrent")
        for name, member in MEMBER_OF.items()
    ])


def known_keys(star: Star) -> DataFrame:
    """``KeyColumn`` and ``KeyValue`` of every dimension row that a fact may refer to."""
    return reduce(DataFrame.unionByName, [
        star[dimension].select(F.lit(column).alias("KeyColumn"), F.col(column).cast("long").alias("KeyValue"))
        for column, dimension in DIMENSION_OF.items()
    ]).distinct()


def dimension_orphan_members(spark: SparkSession, star_dir: str) -> DataFrame:
    """Dimension members that no version marks as current, with their number of versions and latest dates."""
    return member_versions(read_star(spark, star_dir)).groupBy("Dimension", "MemberID").agg(
        F.count(F.lit(1)).alias("Versions"), F.max("StartDate").alias("LastStartDate"),
        F.max("EndDate").alias("LastEndDate"), F.max(F.coalesce("IsCurrent", F.lit(False))).alias("_current"),
    ).filter(~F.col("_current")).drop("_current")


def fact_key_integrity_strict(spark: SparkSession, star_dir: str) -> DataFrame:
    """Facts with a key that is null or that no dimension row has, one row for each such key.

    Distinct key values are looked up, not facts, so a key that many facts
    share is one row of the lookup.
    """
    star = read_star(spark, star_dir)
    keys = star.facts.select("TransactionKey", "TransactionID", F.explode(F.array(*[
        F.struct(F.lit(c).alias("KeyColumn"), F.col(c).cast("long").alias("KeyValue")) for c in DIMENSION_OF])).alias("_key"),
    ).select("TransactionKey", "_key.KeyColumn", "TransactionID", "_key.KeyValue")
    used = keys.select("KeyColumn", "KeyValue").distinct()
    lost = used.join(known_keys(star), ["KeyColumn", "KeyValue"], "left_anti").withColumnsRenamed({"KeyColumn": "_column", "KeyValue": "_value"})
    faulty = keys.join(lost, (F.col("KeyColumn") == F.col("_column")) & F.col("KeyValue").eqNullSafe(F.col("_value")))
    return faulty.select(*keys.columns, F.when(F.col("KeyValue").isNull(), "NULL_KEY").otherwise("UNKNOWN_KEY").alias("Problem"))


def fact_checks(star: Star) -> DataFrame:
    """Transactions loaded twice, and keys that are null or lead to no dimension row.

    One pass over the facts counts how often each transaction and each key
    occurs; only these counts meet the dimensions.
    """
    columns = ["TransactionID", *DIMENSION_OF]
    column, value = F.lit(None).cast("string"), F.lit(None).cast("long")
    for name in columns:
        column = F.when(F.grouping(name) == 0, name).otherwise(column)
    for name in DIMENSION_OF:
        value = F.coalesce(value, F.col(name).cast("long"))
    uses = star.facts.groupingSets([[F.col(c)] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("Uses"), column.alias("KeyColumn")).select(
        "Uses", "KeyColumn", value.alias("KeyValue"), F.col("TransactionID").isNotNull().cast("int").alias("_named"))
    uses = uses.join(known_keys(star).withColumn("_known", F.lit(True)), ["KeyColumn", "KeyValue"], "left")

    def facts_where(condition, amount=F.col("Uses")):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    checks = [Check("facts", "unique_TransactionID", facts_where(F.col("KeyColumn") == "TransactionID", F.col("Uses") - F.col("_named")))]
    for name in DIMENSION_OF:
        of_key, null = F.col("KeyColumn") == name, F.col("KeyValue").isNull()
        checks += [Check("facts", f"not_null_{name}", facts_where(of_key & null)),
                   Check("facts", f"known_{name}", facts_where(of_key & ~null & F.col("_known").isNull()))]
    return run_checks(uses, star.stored_names[FACTS], checks)


def member_checks(star: Star, dimension: str) -> DataFrame:
    """Members with several current versions or none, and versions whose end date contradicts their flag."""
    current, ended = F.coalesce("IsCurrent", F.lit(False)), F.col("EndDate").isNotNull()
    members = star[dimension].groupBy(MEMBER_OF[dimension]).agg(
        F.count_if(current).alias("current"), F.count_if(~current & ~ended).alias("unended"), F.count_if(current & ended).alias("ended"))
    return run_checks(members, star.stored_names[dimension], [
        Check("members", "single_current", F.count_if(F.col("current") > 1)),
        Check("members", "has_current", F.count_if(F.col("current") == 0)),
        Check("members", "expired_has_end_date", F.coalesce(F.sum("unended"), F.lit(0))),
        Check("members", "current_has_no_end_date", F.coalesce(F.sum("ended"), F.lit(0))),
    ])


def audit_star(star: Star) -> DataFrame:
    """21 checks of a star as it is stored; a failed check is a row of the report, never an error."""
    return reduce(DataFrame.unionByName, [fact_checks(star), *[member_checks(star, d) for d in MEMBER_OF]]).select(
        "TableName", "CheckName", "Violations", "Status")


def stored_warehouse_audit(spark: SparkSession, star_dir: str, warehouse: str | None = None) -> DataFrame:
    """Audit the stored star, and store the report as ``gold.stored_star_report``."""
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "stored_audit"))
    wh.overwrite(audit_star(read_star(spark, star_dir)), "gold.stored_star_report")
    return wh.read("gold.stored_star_report")


def repaired_history(versions: DataFrame) -> DataFrame:
    """``versions`` with one unbroken history per member: each ends where the next starts, and the last is current."""
    in_order = Window.partitionBy("Dimension", "MemberID").orderBy("StartDate", "MemberKey")
    following = versions.withColumn("_end", F.lead("StartDate").over(in_order)).withColumn(
        "_current", F.lead("MemberKey").over(in_order).isNull())
    changed = ~F.col("_end").eqNullSafe(F.col("EndDate")) | ~F.col("_current").eqNullSafe(F.col("IsCurrent"))
    return following.select(
        "Dimension", "MemberKey", "MemberID", "StartDate", F.col("_end").alias("EndDate"), F.col("_current").alias("IsCurrent"),
        changed.alias("Changed"))


def dimension_history_repair(spark: SparkSession, star_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mend the stored dimensions, write them as gold tables, and report every version with whether it changed."""
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "history_repair"))
    star = read_star(spark, star_dir)
    repaired = repaired_history(member_versions(star))
    wh.overwrite(repaired, "gold.repaired_versions")
    report = wh.read("gold.repaired_versions")
    for name in MEMBER_OF:
        stored, key = star[name], KEY_OF[name]
        mended = report.filter(F.col("Dimension") == name).select(F.col("MemberKey").alias(key), "EndDate", "IsCurrent")
        wh.overwrite(stored.drop("EndDate", "IsCurrent").join(mended, key).select(*stored.columns), f"gold.{name}")
    return report


def _stored_audit_sql() -> str:
    facts = "stored_fact_transactions"
    checks = [f"SELECT '{facts}' AS TableName, 'unique_TransactionID' AS CheckName, count(*) - count(DISTINCT TransactionID) AS Violations FROM {facts}"]
    for key, dimension in DIMENSION_OF.items():
        checks += [f"SELECT '{facts}', 'not_null_{key}', count(*) FILTER ({key} IS NULL) FROM {facts}",
                   f"SELECT '{facts}', 'known_{key}', count(*) FROM {facts} WHERE {key} NOT IN (SELECT {key} FROM stored_{dimension.lower()})"]
    for dimension, member in MEMBER_OF.items():
        table = f"stored_{dimension.lower()}"
        per_member = f"(SELECT count(*) FILTER (IsCurrent) AS n FROM {table} GROUP BY {member})"
        checks += [f"SELECT '{table}', 'single_current', count(*) FILTER (n > 1) FROM {per_member}",
                   f"SELECT '{table}', 'has_current', count(*) FILTER (n = 0) FROM {per_member}",
                   f"SELECT '{table}', 'expired_has_end_date', count(*) FILTER (NOT IsCurrent AND EndDate IS NULL) FROM {table}",
                   f"SELECT '{table}', 'current_has_no_end_date', count(*) FILTER (IsCurrent AND EndDate IS NOT NULL) FROM {table}"]
    return "SELECT *, CASE WHEN Violations = 0 THEN 'PASS' ELSE 'FAIL' END AS Status FROM (" + " UNION ALL ".join(checks) + ")"


#: The audit as one statement over the stored tables.
STORED_AUDIT_SQL = _stored_audit_sql()
