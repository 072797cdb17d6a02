"""Laws of the queries over Type 2 history, on the dirty sample copy."""

from pyspark.sql import functions as F

from cardmart.plans import gold as G
from cardmart.plans import history as H
from cardmart.sources.feeds import Feeds


def test_current_rows_one_per_member(spark, odd):
    cur = H.current_dimension_rows(spark, odd)
    dim = H.dimension_history(spark, Feeds(spark, odd), "Dim_Customer")
    assert cur.count() == cur.select("CustomerID").distinct().count() == dim.select("CustomerID").distinct().count()
    assert dim.filter("IsCurrent AND EndDate IS NOT NULL").count() == 0


def test_members_with_history_and_snapshot(spark, odd):
    members = H.members_with_history(spark, odd)
    per_id = members.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n"), F.count_if("IsCurrent").alias("cur"))
    assert per_id.filter("n < 2 OR cur != 1").count() == 0
    snap = H.dimension_as_of_snapshot(spark, odd, at="2023-06-30")
    assert snap.count() == snap.select("CustomerID").distinct().count() > 0
    sample = H.scd_history_sample(spark, odd).collect()
    assert len(sample) == 10
    assert [(r.CustomerID, r.StartDate) for r in sample] == sorted((r.CustomerID, r.StartDate) for r in sample)


def test_change_trails_agree(spark, odd):
    customers = H.scd_audit_trail(spark, odd)
    all_dims = H.dimension_audit_trail(spark, odd).filter("Dimension = 'Dim_Customer'").withColumnRenamed(
        "NaturalKey", "CustomerID"
    ).drop("Dimension")
    assert customers.exceptAll(all_dims).count() == 0 and all_dims.exceptAll(customers).count() == 0
    assert customers.filter(F.col("OldValue").eqNullSafe(F.col("NewValue"))).count() == 0


def test_change_history_totals(spark, odd):
    feeds = Feeds(spark, odd)
    history = {r.Dimension: (r.o, r.c) for r in H.dimension_change_history(spark, odd).groupBy("Dimension").agg(
        F.sum("VersionsOpened").alias("o"), F.sum("VersionsClosed").alias("c")).collect()}
    for table in G.DIMENSIONS:
        dim = H.dimension_history(spark, feeds, table)
        assert history[table] == (dim.count(), dim.filter(~F.col("IsCurrent")).count())


def test_point_in_time_and_reclassification(spark, odd):
    pit = H.point_in_time_fact_attributes(spark, odd)
    assert pit.filter(F.col("VersionStart").isNull() & F.col("IsHighRiskAtDate").isNotNull()).count() == 0
    assert pit.filter(F.col("VersionStart").isNull() & F.col("RiskLevelAtDate").isNotNull()).count() == 0
    impact = H.merchant_reclassification_impact(spark, odd)
    assert impact.filter((F.col("Transactions") == 0) != F.col("FraudRatePct").isNull()).count() == 0
    assert impact.filter(F.col("FraudCount") > F.col("Transactions")).count() == 0


def test_changed_rows_flag_a_change(spark, odd):
    changed = H.changed_dimension_rows(spark, odd)
    assert changed.filter(~(F.col("CityChanged") | F.col("FullNameChanged") | F.col("GenderChanged")
                            | F.col("AgeChanged"))).count() == 0
