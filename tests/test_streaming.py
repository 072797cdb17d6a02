"""The streaming jobs, fed landed files in export order, against the batch results."""

import glob
import os
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardmart.plans import gold as G
from cardmart.plans import silver as S
from cardmart.sources.feeds import PAYMENT_COLUMNS, Feeds
from cardmart.streaming.customers import CustomerStream
from cardmart.streaming.payments import STATE_PROVIDER, PaymentStream, await_all, counted_for_windows, released_once, window_totals


def land(spark, src, key, out_dir, n_files):
    """Write a feed as ``n_files`` files in (LoadDate, key) order, oldest first by modification time."""
    df = spark.read.parquet(src)
    df.repartitionByRange(n_files, "LoadDate", key).sortWithinPartitions("LoadDate", key).write.parquet(out_dir)
    parts = sorted(glob.glob(os.path.join(out_dir, "part-*.parquet")))
    base = time.time() - 10 * len(parts)
    for i, path in enumerate(parts):
        os.utime(path, (base + i, base + i))
    return out_dir


def run_with_stops(run, stops: set[int]) -> int:
    """Call ``run(on_step)`` until it ends, failing it once at each write in ``stops``; returns the number of failures."""
    left, failed = set(stops), 0

    def stop_once(write: int, step: str) -> None:
        if write in left:
            left.discard(write)
            raise RuntimeError(f"planned stop in write {write}: {step}")

    while True:
        before = len(left)
        try:
            run(stop_once)
            return failed
        except StreamingQueryException:
            if len(left) == before:
                raise
            failed += 1


@pytest.fixture(scope="module")
def payment_run(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("payments")
    landing = land(spark, f"{sf001}/card_payments.parquet", "TransactionID", str(root / "landing"), 5)
    stream = PaymentStream(spark, str(root / "warehouse"))
    restarts = run_with_stops(lambda stop: stream.run(landing, Feeds(spark, sf001), files_per_batch=2, on_step=stop), {1})
    stream.finish()
    stream.landing = landing
    return stream, restarts


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_is_exactly_the_feed(spark, sf001, payment_run):
    stream, restarts = payment_run
    assert restarts == 1
    bronze = stream.bronze()
    assert bronze.filter(F.col("IngestedAt").isNull()).count() == 0
    assert same(bronze.select(*PAYMENT_COLUMNS), spark.read.parquet(f"{sf001}/card_payments.parquet"))


def test_silver_keeps_first_arrival(spark, sf001, payment_run):
    stream, _ = payment_run
    expected = S.build_silver_transactions(Feeds(spark, sf001).payments, latest=False)
    assert same(stream.silver(), expected)


def test_facts_alerts_and_windows(spark, payment_run):
    stream, _ = payment_run
    silver = stream.silver()
    facts = stream.facts()
    assert facts.count() == silver.count() == facts.select("TransactionKey").distinct().count()
    assert facts.filter(F.col("TransactionKey") <= 0).count() == 0
    alerts = stream.alerts()
    assert alerts.count() == silver.filter(F.col("IsFraud")).count()
    both = alerts.filter("AlertReason = 'BOTH'").collect()
    assert all(r.Amount > 10000 and r.FraudScore > 0.8 for r in both)
    assert alerts.filter(F.col("AlertReason").isNull()).count() == 0
    assert same(stream.windows(), window_totals(counted_for_windows(silver, 8)))


def test_rerun_after_completion_adds_nothing(spark, sf001, payment_run):
    stream, _ = payment_run
    before = stream.facts().count(), stream.bronze().count()
    stream.run(stream.landing, Feeds(spark, sf001))
    stream.finish()
    assert (stream.facts().count(), stream.bronze().count()) == before


def test_customer_stream_equals_replay(spark, sf001, tmp_path):
    landing = land(spark, f"{sf001}/cardholders.parquet", "CustomerID", str(tmp_path / "landing"), 4)
    stream = CustomerStream(spark, str(tmp_path / "warehouse"))
    assert run_with_stops(lambda stop: stream.run(landing, files_per_batch=1, on_step=stop), {1}) == 1
    stream.finish()
    feeds = Feeds(spark, sf001)
    replay = G.replay_dimension(spark, G.daily_dimension_batches(feeds)["Dim_Customer"], "Dim_Customer")
    cols = [c for c in replay.columns if c != "CustomerKey"]
    got = stream.dimension()
    assert same(got.select(cols), replay.select(cols))
    assert got.select("CustomerKey").distinct().count() == got.count()


def test_files_after_finish_arrive_once(spark, sf001, tmp_path, payment_run):
    """Both streams finish over half their files, then take up the other half."""
    customers = land(spark, f"{sf001}/cardholders.parquet", "CustomerID", str(tmp_path / "customers"), 4)
    payments, dimension = PaymentStream(spark, str(tmp_path / "a")), CustomerStream(spark, str(tmp_path / "b"))
    runs = [(payment_run[0].landing, payments, lambda d: payments.run(d, Feeds(spark, sf001), 2)), (customers, dimension, dimension.run)]
    for landed, stream, run in runs:
        folder = tmp_path / stream.__class__.__name__
        folder.mkdir()
        parts = sorted(glob.glob(os.path.join(landed, "part-*.parquet")))
        for half in (parts[: len(parts) // 2], parts[len(parts) // 2 :]):
            for path in half:
                shutil.copy2(path, folder)
            run(str(folder))
            stream.finish()
    whole = payment_run[0]
    assert same(payments.bronze().select(*PAYMENT_COLUMNS), whole.bronze().select(*PAYMENT_COLUMNS))
    assert same(payments.silver(), whole.silver()) and same(payments.windows(), whole.windows())
    assert payments.facts().count() == whole.facts().count()
    replay = G.replay_dimension(spark, G.daily_dimension_batches(Feeds(spark, sf001))["Dim_Customer"], "Dim_Customer")
    cols = [c for c in replay.columns if c != "CustomerKey"]
    assert same(dimension.dimension().select(cols), replay.select(cols))


def test_held_rows_are_released_once(spark):
    """A re-sent row counts only while its ID is held back; it then replaces the held row."""
    def rows(*values):
        named = spark.createDataFrame(values, "TransactionID string, Amount string, IsNew boolean")
        return named.select(*[F.col(c) if c in ("TransactionID", "Amount") else F.lit("x").alias(c) for c in PAYMENT_COLUMNS], "IsNew")

    held = rows(("waits", "1", True), ("improved", "5", True)).drop("IsNew")
    batch = rows(("new", "2", True), ("improved", "3", False), ("released", "4", False))
    got = released_once(held, batch)
    assert {(r.TransactionID, r.Amount) for r in got.collect()} == {("waits", "1"), ("improved", "3"), ("new", "2")} and got.count() == 3


def test_stream_state_lies_on_disk(spark, warehouse):
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        session = PaymentStream(spark, warehouse).stream_session()
        assert session.conf.get(STATE_PROVIDER).endswith("RocksDBStateStoreProvider")
        assert spark.conf.get(STATE_PROVIDER).endswith("HDFSBackedStateStoreProvider")
        assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def test_state_is_written_without_lookups_for_its_row_count(spark, warehouse):
    session = PaymentStream(spark, warehouse).stream_session()
    assert session.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"


def test_a_failure_is_raised_once_every_query_has_ended():
    ended = []

    class Query:
        def __init__(self, name, fails):
            self.name, self.fails = name, fails

        def awaitTermination(self):
            ended.append(self.name)
            if self.fails:
                raise StreamingQueryException(self.name)

    with pytest.raises(StreamingQueryException, match="first"):
        await_all([Query("first", True), Query("second", False), Query("third", True)])
    assert ended == ["first", "second", "third"]
