"""The audit: report shape on the sample feeds, and every check failing on a planted violation."""

import datetime as dt
from decimal import Decimal

from cardmart.operators import quality as Q
from cardmart.plans import audit as A
from cardmart.plans import gold as G
from cardmart.sources.feeds import Feeds

CATEGORY_COUNTS = {"null": 7, "duplicate": 5, "value": 6, "reference": 4, "scd": 5}


def test_quality_audit_report(spark, sf001, warehouse):
    report = A.quality_audit(spark, sf001, warehouse=warehouse).collect()
    assert len(report) == 27
    assert len({(r.TableName, r.CheckName) for r in report}) == 27
    counts = {}
    for r in report:
        counts[r.Category] = counts.get(r.Category, 0) + 1
        assert r.Status == ("PASS" if r.Violations == 0 else "FAIL")
    assert counts == CATEGORY_COUNTS
    card = A.scorecard(spark.createDataFrame([r.asDict() for r in report])).collect()
    assert {r.Category: r.ChecksRun for r in card} == CATEGORY_COUNTS


class PlantedSilver:
    """Silver-shaped tables with one planted violation per value rule (made up for the test)."""

    def __init__(self, spark):
        self.customers = spark.createDataFrame(
            [("C1", 17, True, "a@b"), ("C2", 30, False, "x"), ("C3", 40, None, None), ("C4", None, True, "c@d")],
            "CustomerID string, Age int, IsValidEmail boolean, Email string",
        )
        self.cards = spark.createDataFrame(
            [("K1", Decimal("0.00")), ("K2", None), ("K3", Decimal("5.00"))], "CardID string, CreditLimit decimal(18,2)"
        )
        self.transactions = spark.createDataFrame(
            [("T1", Decimal("0.00"), Decimal("1.20"), dt.date(2026, 2, 1)),
             ("T2", Decimal("3.00"), None, dt.date(2025, 1, 1))],
            "TransactionID string, Amount decimal(18,2), FraudScore decimal(5,2), TransactionDate date",
        )


def test_every_value_rule_can_fail(spark):
    got = {r.CheckName: r.Violations for r in A.value_rule_checks(PlantedSilver(spark)).collect()}
    assert got == {"age_range": 1, "valid_email": 2, "credit_limit_positive": 2, "amount_positive": 1,
                   "fraud_score_range": 1, "no_future_date": 1}


def test_null_unique_and_reference_checks_can_fail(spark):
    keys = spark.createDataFrame([("A",), ("A",), (None,), ("B",)], "k string")
    rows = {r.CheckName: r for r in Q.run_checks(keys, "t", [Q.not_null("k"), Q.unique("k")]).collect()}
    assert rows["not_null_k"].Violations == 1 and rows["not_null_k"].Status == "FAIL"
    assert rows["unique_k"].Violations == 2
    facts = spark.createDataFrame([(1, None, 3, 20240101), (None, 2, 3, None)],
                                  "CustomerKey long, CardKey long, MerchantKey long, DateKey int")
    got = {r.CheckName: r.Violations for r in A.fact_reference_checks(facts).collect()}
    assert got == {"customer_key": 1, "card_key": 1, "merchant_key": 0, "date_key": 1}


def test_scd_checks_can_fail(spark):
    d = dt.date(2024, 1, 1)
    dim = spark.createDataFrame(
        [("A", d, None, True), ("A", d, None, True), ("B", d, None, False), ("C", d, d, True), ("D", d, d, False)],
        "CustomerID string, StartDate date, EndDate date, IsCurrent boolean",
    )
    single = Q.single_current(dim, "CustomerID", "gold.Dim_Customer").collect()
    assert single[0].Violations == 1 and single[0].Status == "FAIL"
    got = {r.CheckName: r.Violations for r in A.validity_date_checks(dim).collect()}
    assert got == {"expired_has_end_date": 1, "current_has_no_end_date": 1}


def test_layer_counts_reconcile(spark, sf001):
    rows = {(r.Layer, r.TableName): r.Rows for r in A.layer_row_counts(spark, sf001).collect()}
    assert len(rows) == 14
    assert rows[("bronze", "transactions")] == spark.read.parquet(f"{sf001}/card_payments.parquet").count()
    assert rows[("gold", "Fact_Transactions")] >= rows[("gold", "Dim_Date")] > 0
    assert set(G.GOLD_TABLES) == {t for layer, t in rows if layer == "gold"}


def test_replayed_facts_keep_only_their_keys(spark, sf001):
    facts = A.ReplayedStar(spark, Feeds(spark, sf001)).facts
    assert set(facts.columns) == {"TransactionID", "LoadedOn", "DateKey", "CustomerKey", "CardKey", "MerchantKey"}
