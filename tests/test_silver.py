"""Silver builders against their DuckDB statements, on the sample feeds and the dirty copy."""

import pytest
from pyspark.sql import functions as F

from cardmart.plans import silver as S
from cardmart.sources.feeds import Feeds

from compare import assert_same_rows, duck, duck_rows

ENTITIES = [
    ("customers", S.CUSTOMER_COLUMNS),
    ("cards", S.CARD_COLUMNS),
    ("merchants", S.MERCHANT_COLUMNS),
    ("transactions", S.TRANSACTION_COLUMNS),
    ("dates", S.DATE_COLUMNS),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("entity,columns", ENTITIES)
def test_silver_matches_reference_sql(spark, request, which, entity, columns):
    feed_dir = request.getfixturevalue(which)
    got = S.Silver(Feeds(spark, feed_dir)).table(entity)
    assert got.columns == columns
    expected = duck_rows(duck(feed_dir), S.with_silver_sql(f"SELECT * FROM silver_{entity}"), columns)
    assert_same_rows(got, expected, columns)


def test_one_row_per_key(spark, odd):
    silver = S.Silver(Feeds(spark, odd))
    for entity, key in [("customers", "CustomerID"), ("cards", "CardID"), ("merchants", "MerchantID"),
                        ("transactions", "TransactionID"), ("dates", "DateKey")]:
        df = silver.table(entity)
        assert df.count() == df.select(key).distinct().count(), entity
        assert df.filter(F.col(key).isNull()).count() == 0


def test_silver_transaction_types(spark, sf001):
    df = S.Silver(Feeds(spark, sf001)).transactions
    types = dict(df.dtypes)
    assert types["Amount"] == "decimal(18,2)"
    assert types["FraudScore"] == "decimal(5,2)"
    assert types["TransactionDate"] == "date"
    assert types["TransactionHour"] == "int"
    assert types["IsFraud"] == "boolean"
