"""Physical plans of the hot queries: no Python evaluation, no cartesian joins, pushed filters, map-side limits."""

import pytest

from cardmart.plans import analytics as A
from cardmart.plans import history as H
from cardmart.plans import marts as M
from cardmart.plans import profiling as P
from cardmart.plans import silver as S
from cardmart.sources.feeds import Feeds

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    ("fraud_summary", M.fraud_summary), ("customer_segments", M.customer_segments),
    ("fraud_rollup_cube", M.fraud_rollup_cube), ("top_customers", M.top_customers),
    ("card_velocity_flags", A.card_velocity_flags), ("orphan_transactions", A.orphan_transactions),
    ("dedup_by_latest_extract", P.dedup_by_latest_extract), ("cleansing_reject_report", P.cleansing_reject_report),
    ("point_in_time_fact_attributes", H.point_in_time_fact_attributes), ("scd_audit_trail", H.scd_audit_trail),
]


@pytest.mark.parametrize("name,job", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_python_or_cartesian_operators(spark, sf001, name, job):
    text = plan(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_survivor_selection_limits_before_the_shuffle(spark, sf001):
    text = plan(S.Silver(Feeds(spark, sf001)).transactions)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_key_filters_reach_the_scan(spark, sf001):
    df = S.Silver(Feeds(spark, sf001)).transactions
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(TransactionID), IsNotNull(CustomerID), IsNotNull(CardID), IsNotNull(MerchantID)]" in text


def test_marts_read_only_the_feeds_they_need(spark, sf001):
    df = M.risk_gauge(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    # The risk gauge needs no customer, card or merchant attribute.
    assert "card_payments" in text and "cardholders" not in text
