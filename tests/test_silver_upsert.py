"""Merging exports into the bucketed silver transactions."""

import glob
import os

from pyspark.sql import functions as F

from cardmart.plans import silver as S
from cardmart.sources.feeds import Feeds


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_correction_rewrites_its_bucket_alone(spark, sf001, tmp_path, warehouse):
    feed = spark.read.parquet(f"{sf001}/card_payments.parquet")
    first, later = str(tmp_path / "first"), str(tmp_path / "later")
    feed.write.parquet(f"{first}/card_payments.parquet")
    silver = S.silver_transactions_upsert(spark, first, days_per_batch=700, warehouse=warehouse, buckets=8)
    assert same(silver, S.build_silver_transactions(Feeds(spark, first).payments))
    one = silver.orderBy("TransactionID").first()["TransactionID"]
    folders = f"{warehouse}/silver.db/transactions_buckets/v=*"
    merges = len(glob.glob(folders))

    # Made up for the test: a later export sets the payment's amount to zero, which deletes it.
    wrong = feed.filter(F.col("TransactionID") == one).limit(1).withColumn("Amount", F.lit("0")).withColumn("LoadDate", F.lit("2031-01-01 00:00:00"))
    feed.unionByName(wrong).write.parquet(f"{later}/card_payments.parquet")
    after = S.silver_transactions_upsert(spark, later, days_per_batch=100_000, warehouse=warehouse, buckets=99)
    assert same(after, S.build_silver_transactions(Feeds(spark, later).payments))
    assert after.filter(F.col("TransactionID") == one).isEmpty()
    assert same(spark.table(S.UPSERT_TABLE), after)
    assert len(glob.glob(folders)) == merges + 1
    newest = sorted(glob.glob(folders))[-1]
    assert len([f for f in os.listdir(newest) if f.startswith("Bucket=")]) == 1


def test_latest_changes_ranks_rows_once(spark, sf001):
    changes = S.latest_changes(S.with_export_day(Feeds(spark, sf001).payments))
    assert changes.count() == changes.select("TransactionID").distinct().count()
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
