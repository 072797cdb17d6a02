"""Reports and audit of a stored star, against SQL over the same tables and on planted faults."""

import pytest

from cardmart.plans import reports, stored_star
from cardmart.plans.star import FACTS, Star, read_star
from compare import assert_same_rows, duck, duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_equal_sql_and_add_up(spark, request, warehouse, folder):
    folder = request.getfixturevalue(folder)
    got = reports.dashboard_refresh(spark, folder, warehouse)
    assert_same_rows(got, duck_rows(duck(folder), reports.DASHBOARD_SQL, got.columns))
    facts = read_star(spark, folder).facts.count()
    assert {r[1] for r in got.groupBy("Report").sum("Transactions").collect()} == {facts}
    stored = spark.read.parquet(f"{warehouse}/gold.db/report_fraud_patterns")
    assert stored.count() == got.filter("Report = 'fraud_patterns'").count() > 0


def test_the_facts_are_read_once(spark, sf001):
    plan = reports.sums_by_keys(read_star(spark, sf001).facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_equals_sql(spark, request, warehouse, folder):
    folder = request.getfixturevalue(folder)
    got = stored_star.stored_warehouse_audit(spark, folder, warehouse)
    assert got.count() == 21
    assert_same_rows(got, duck_rows(duck(folder), stored_star.STORED_AUDIT_SQL, got.columns))


def test_empty_star_passes_every_check_and_reports_nothing(spark, sf001, warehouse):
    star = read_star(spark, sf001)
    empty = Star({name: table.limit(0) for name, table in star.tables.items()}, star.stored_names)
    assert {(r.Violations, r.Status) for r in stored_star.audit_star(empty).collect()} == {(0, "PASS")}
    assert reports.sums_by_keys(empty[FACTS]).count() == 0
