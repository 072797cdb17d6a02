"""Boundary cases of every cleansing and business rule, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardmart.functions import parse_date, parse_money, parse_score, title_case, trim_lower, trim_upper
from cardmart.functions import rules as R
from cardmart.plans import silver as S


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_parse_money(spark):
    raw = ["-1,250.50", "12,50", "1.234,56", "0.004", " 27,500 ", "150,000.00", "N/A", "TBD", "", None,
           "1.000.000,00", "99999999999999999999"]
    got = col_values(one_column(spark, raw), parse_money("x"))
    assert got == [Decimal("-1250.50"), Decimal("1250.00"), Decimal("1.23"), Decimal("0.00"), Decimal("27500.00"),
                   Decimal("150000.00"), None, None, None, None, None, None]
    assert col_values(one_column(spark, ["-1,250.50"]), parse_money("x", absolute=True)) == [Decimal("1250.50")]


def test_parse_score(spark):
    raw = ["0.805", "0.804", "0.8", ".9", "1.2", "-0.1", "0,85", "n/a", "", " 0.25 ", None]
    got = col_values(one_column(spark, raw), parse_score("x"))
    assert got == [Decimal("0.81"), Decimal("0.80"), Decimal("0.80"), Decimal("0.90"), Decimal("1.20"),
                   Decimal("-0.10"), None, None, None, Decimal("0.25"), None]


def test_parse_date_is_strict(spark):
    raw = ["2024-03-01", "2024-02-29", "2023-02-30", "2024-13-01", "2024-3-01", "2024/03/01", "01/03/2024",
           "19850611", "2024-03-01 10:00:00", " 2024-03-01", "junk", None]
    got = col_values(one_column(spark, raw), parse_date("x"))
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 2, 29)] + [None] * 10


def test_text_rules(spark):
    df = one_column(spark, [" aNN  lee ", "\tbob smith\t", "dis-chem", "   ", None])
    assert col_values(df, title_case("x")) == ["Ann  Lee", "\tbob Smith\t", "Dis-chem", "", None]
    assert col_values(df, trim_upper("x")) == ["ANN  LEE", "\tBOB SMITH\t", "DIS-CHEM", "", None]
    assert col_values(one_column(spark, [" A@B "]), trim_lower("x")) == ["a@b"]


def test_age_bands_and_email(spark):
    ages = one_column(spark, [17, 18, 24, 25, 45, 46, 100, 101], "int")
    assert col_values(ages, R.age_group("x")) == ["Youth", "Youth", "Youth", "Adult", "Adult", "Senior", "Senior", "Senior"]
    emails = one_column(spark, ["a@b", "ab", "n/a", None])
    assert col_values(emails, R.is_valid_email("x")) == [True, False, False, None]


def test_card_rules(spark):
    limits = one_column(spark, ["49999.99", "50000", "100000"], "string").select(F.col("x").cast("decimal(18,2)").alias("x"))
    assert col_values(limits, R.card_tier("x")) == ["Silver", "Gold", "Platinum"]
    assert col_values(limits, R.available_credit("x")) == [Decimal("39999.99"), Decimal("40000.00"), Decimal("80000.00")]
    as_of = dt.date(2026, 1, 31)
    expiry = one_column(spark, [dt.date(2026, 1, 30), as_of, None], "date")
    assert col_values(expiry, R.is_expired("x", as_of)) == [True, False, None]


def test_merchant_rules(spark):
    cats = one_column(spark, ["TRAVEL", "GAMBLING", "RETAIL", None])
    assert col_values(cats, R.merchant_segment("x")) == ["Premium", "Risky", "Standard", "Standard"]
    risk = one_column(spark, [" high", "HIGH\t", None]).select(trim_upper("x").alias("x"))
    assert col_values(risk, R.is_high_risk("x")) == [True, False, None]


@pytest.mark.parametrize(
    "amount,score,expected",
    [("10000.00", "0.80", False), ("10000.01", "0.00", True), ("1.00", "0.80", False), ("1.00", "0.81", True),
     ("1.00", None, None), ("20000.00", None, True)],
)
def test_fraud_rule(spark, amount, score, expected):
    df = spark.createDataFrame([(amount, score)], "a string, s string").select(
        F.col("a").cast("decimal(18,2)").alias("a"), F.col("s").cast("decimal(5,2)").alias("s")
    )
    assert col_values(df, R.is_fraud("a", "s")) == [expected]


def test_spend_and_calendar(spark):
    amounts = one_column(spark, ["99.99", "100", "500", "500.01", "4999.99", "5000"]).select(
        F.col("x").cast("decimal(18,2)").alias("x")
    )
    assert col_values(amounts, R.spend_category("x")) == [
        "Low Spend", "Medium Spend", "Medium Spend", "High Spend", "High Spend", "High Spend"
    ]
    assert col_values(amounts, R.is_high_value("x")) == [False, False, False, False, False, True]
    days = one_column(spark, [dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)], "date")
    assert col_values(days, R.day_name("x")) == ["Saturday", "Sunday", "Monday"]
    assert col_values(days, R.is_weekend("x")) == [True, True, False]
    assert col_values(days, R.date_key("x")) == [20240302, 20240303, 20240304]
    assert col_values(days, R.transaction_hour("x")) == [0, 0, 0]


def test_rate_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (1, 40000), (1, 20000), (0, 5), (3, 0)], "n long, d long")
    assert col_values(df, R.rate_pct(F.col("n"), F.col("d"))) == [12.5, 33.33, 0.0, 0.01, 0.0, None]


def payment(tx, amount="10.00", score="0.10", date="2026-01-01", load="2026-01-02 01:00:00.000000", **kw):
    row = dict(TransactionID=tx, CustomerID="C1", CardID="K1", MerchantID="M1", Amount=amount, FraudScore=score,
               Currency=" zar ", Channel="\tpos ", TransactionDate=date, TransactionType="PURCHASE",
               SourceFileName="f.csv", LoadDate=load)
    row.update(kw)
    return row


def test_silver_transactions_order_of_steps(spark):
    # Made-up payment rows covering the survivor rule and every filter.
    rows = [
        payment("T1", amount="5.00", load="2026-01-02 01:00:00.000000"),
        payment("T1", amount="-7.00", load="2026-01-03 01:00:00.000000"),   # latest export wins, sign dropped
        payment("T2", amount="0", load="2026-01-03 01:00:00.000000"),      # latest survivor fails: key removed
        payment("T2", amount="8.00", load="2026-01-02 01:00:00.000000"),
        payment("T3", date="2026-02-01"),                                   # after as-of
        payment("T4", date="2024-02-30"),                                   # impossible date
        payment("T5", CustomerID=None),                                     # null key
        payment("T6", amount="3.00", score="0.50"),                         # ties: least remaining columns
        payment("T6", amount="2.00", score="0.50"),
    ]
    df = spark.createDataFrame(rows, schema=", ".join(f"{c} string" for c in rows[0]))
    out = {r.TransactionID: r for r in S.build_silver_transactions(df, "2026-01-31").collect()}
    assert sorted(out) == ["T1", "T6"]
    assert out["T1"].Amount == Decimal("7.00")
    assert out["T6"].Amount == Decimal("2.00")
    assert out["T1"].Currency == "ZAR" and out["T1"].Channel == "\tPOS"
