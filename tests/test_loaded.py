"""Reports and checks give the same rows from stored tables as from the feeds."""

import pytest

from cardmart.plans import analytics, audit, bronze, history, marts
from cardmart.plans import gold as G
from cardmart.plans.loaded import LoadedWarehouse
from cardmart.sources.feeds import Feeds
from compare import normalize, spark_rows

MARTS = [
    marts.fraud_summary, marts.executive_kpis, marts.revenue_trend, marts.customer_segments, marts.top_customers, marts.fraud_patterns,
    marts.high_risk_transactions, marts.risk_gauge, marts.merchant_performance, marts.spend_breakdown, marts.weekend_trends,
    marts.merchant_rank_in_category, marts.fraud_rollup_cube, analytics.card_utilisation_monthly, analytics.orphan_transactions,
    analytics.heavy_hitter_cards, analytics.linked_customer_groups, analytics.rolling_fraud_rate,
    audit.check_not_null_keys, audit.check_value_rules,
]
HISTORY = [
    history.current_dimension_rows, history.members_with_history, history.scd_history_sample, history.scd_audit_trail,
    history.dimension_audit_trail, history.dimension_change_history, audit.check_single_current, audit.check_validity_dates,
    audit.check_fact_references,
]


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    bronze.batch_end_to_end(spark, sf001, warehouse=root)
    return LoadedWarehouse(spark, root)


@pytest.fixture(scope="module")
def replayed(spark, sf001, tmp_path_factory):
    warehouse = LoadedWarehouse(spark, str(tmp_path_factory.mktemp("replayed")))
    G.replay_exports(spark, Feeds(spark, sf001), warehouse.store)
    return warehouse


def without_keys(df):
    """Surrogate keys depend on how a dimension was loaded."""
    return df.drop("CustomerKey", "CardKey", "MerchantKey")


@pytest.mark.parametrize("report", MARTS, ids=lambda f: f.__name__)
def test_marts(spark, sf001, loaded, report):
    assert normalize(spark_rows(report(spark, loaded))) == normalize(spark_rows(report(spark, sf001)))


@pytest.mark.parametrize("report", HISTORY, ids=lambda f: f.__name__)
def test_history(spark, sf001, replayed, report):
    assert normalize(spark_rows(without_keys(report(spark, replayed)))) == normalize(spark_rows(without_keys(report(spark, sf001))))


def test_audit_reads_the_stored_tables(spark, loaded, warehouse):
    report = audit.quality_audit(spark, loaded, warehouse=warehouse)
    assert report.count() == 27
    assert normalize(spark_rows(report)) == normalize(spark_rows(loaded.store.wh.read(audit.REPORT_TABLE)))
