"""Gold loads: counts, reruns, key integrity, restart equivalence and point-in-time binding."""

import datetime as dt

from pyspark.sql import functions as F

from cardmart.plans import gold as G
from cardmart.plans import history as H
from cardmart.plans import silver as S
from cardmart.plans.batches import with_export_day
from cardmart.plans.late_members import with_bindings
from cardmart.sources.feeds import PAYMENT_COLUMNS, Feeds


def test_gold_load_appends_silver_rows_once(spark, sf001, warehouse):
    silver = S.Silver(Feeds(spark, sf001))
    expected = {
        "Dim_Date": silver.dates.count(), "Dim_Customer": silver.customers.count(), "Dim_Card": silver.cards.count(),
        "Dim_Merchant": silver.merchants.count(), "Fact_Transactions": silver.transactions.count(),
    }
    metrics = G.load_row_metrics(spark, sf001, warehouse=warehouse)
    got = {(r.Run, r.TableName): r.RowsWritten for r in metrics.collect()}
    assert {t: got[(1, t)] for t in expected} == expected
    assert all(got[(2, t)] == 0 for t in expected)


def test_fact_load_keys(spark, sf001, warehouse):
    facts = G.fact_transactions_load(spark, sf001, warehouse=warehouse)
    assert facts.columns == G.FACT_COLUMNS
    silver = S.Silver(Feeds(spark, sf001))
    n = facts.count()
    assert n == silver.transactions.count()
    assert facts.select("TransactionKey").distinct().count() == n
    assert facts.filter(F.col("TransactionKey") <= 0).count() == 0
    # A null customer key exactly when the transaction's customer is not a silver customer.
    tx = silver.transactions.join(silver.customers.select("CustomerID", F.lit(1).alias("_c")), "CustomerID", "left")
    missing = tx.filter(F.col("_c").isNull()).count()
    assert facts.filter(F.col("CustomerKey").isNull()).count() == missing


def test_restart_equals_uninterrupted_replay(spark, sf001):
    straight = G.extract_history_replay(spark, sf001, days_per_batch=500)
    resumed = G.restart_after_stop(spark, sf001, days_per_batch=500)
    assert straight.count() == resumed.count() > 0
    assert straight.exceptAll(resumed).count() == 0 and resumed.exceptAll(straight).count() == 0


def test_replay_binds_versions_current_on_load_day(spark, sf001):
    feeds = Feeds(spark, sf001)
    replay = G.extract_history_replay(spark, sf001)
    loads = H.replayed_loads(feeds)
    assert replay.count() == loads.count()
    for table, prefix in (("Dim_Customer", "Customer"), ("Dim_Merchant", "Merchant")):
        nk = G.DIMENSIONS[table].natural_key
        versions = H.dimension_history(spark, feeds, table).select(nk, "StartDate", "EndDate")
        bound = replay.join(loads.select("TransactionID", nk), "TransactionID")
        checked = bound.join(versions, [bound[nk] == versions[nk], bound[f"{prefix}VersionStart"] == versions.StartDate], "left")
        bad = checked.filter(
            F.col(f"{prefix}VersionStart").isNotNull()
            & ~((F.col("StartDate") <= F.col("LoadedOn")) & (F.col("EndDate").isNull() | (F.col("LoadedOn") < F.col("EndDate"))))
        )
        assert bad.count() == 0, table
        unbound = bound.filter(F.col(f"{prefix}VersionStart").isNull()).join(
            versions, [bound[nk] == versions[nk], versions.StartDate <= bound.LoadedOn,
                       versions.EndDate.isNull() | (bound.LoadedOn < versions.EndDate)], "left_semi"
        )
        assert unbound.count() == 0, table


def test_dim_date_load_equals_calendar(spark, sf001, warehouse):
    loaded = G.dim_date_load(spark, sf001, warehouse=warehouse)
    calendar = S.Silver(Feeds(spark, sf001)).dates
    assert loaded.count() == loaded.select("DateKey").distinct().count()
    assert loaded.exceptAll(calendar).count() == 0 and calendar.exceptAll(loaded).count() == 0


def test_upsert_equals_rebuild_and_rerun_is_a_no_op(spark, sf001, warehouse):
    first = S.silver_transactions_upsert(spark, sf001, days_per_batch=300, warehouse=warehouse)
    rebuilt = S.Silver(Feeds(spark, sf001)).transactions
    assert first.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(first).count() == 0
    again = S.silver_transactions_upsert(spark, sf001, days_per_batch=300, warehouse=warehouse)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_batch_windows_cover_days():
    lo, hi = dt.date(2021, 1, 1), dt.date(2021, 3, 1)
    windows = G.batch_windows(lo, hi, 20)
    assert windows[0][0] == lo and windows[-1][1] == hi
    assert all(b[0] == a[1] + dt.timedelta(days=1) for a, b in zip(windows, windows[1:]))
    assert G.batch_windows(lo, hi, None) == [(lo, hi)]


def test_replay_goes_on_with_new_export_days(spark, sf001, tmp_path):
    early = tmp_path / "early"
    for feed in ("cardholders", "cards", "merchants", "card_payments"):
        spark.read.parquet(f"{sf001}/{feed}.parquet").filter("LoadDate < '2023-06-01'").write.parquet(f"{early}/{feed}.parquet")
    store, whole = G.StarStore(spark, str(tmp_path / "a")), G.StarStore(spark, str(tmp_path / "b"))
    G.replay_exports(spark, Feeds(spark, str(early)), store)
    first = store.facts(store.last_commit()).count()
    G.replay_exports(spark, Feeds(spark, sf001), store, days_per_batch=900)
    G.replay_exports(spark, Feeds(spark, sf001), whole)
    got, wanted = (G.loaded_facts_with_versions(s).select(*G.REPLAY_COLUMNS) for s in (store, whole))
    assert 0 < first < got.count()
    assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0
    assert G.replay_exports(spark, Feeds(spark, sf001), store) == []


def test_names_follow_commits_and_take_new_shapes(spark, sf001, tmp_path):
    G.dim_date_load(spark, sf001, warehouse=str(tmp_path / "dates"))
    store = G.StarStore(spark, str(tmp_path / "star"))

    def stop(batch, step):
        if step == "Dim_Date written":
            raise RuntimeError("planned stop")

    try:
        G.replay_exports(spark, Feeds(spark, sf001), store, on_step=stop)
        raise AssertionError("the load should have stopped")
    except RuntimeError:
        pass
    assert spark.table("gold.Dim_Card").count() == 0
    # Committed rows show even if the run stops right after the log row.
    G.ensure_star_tables(store)
    assert spark.table("gold.Fact_Transactions").count() == 0
    G.replay_exports(spark, Feeds(spark, sf001), store)
    assert spark.table("gold.Fact_Transactions").count() == store.facts(store.last_commit()).count() > 0
    assert spark.table("gold.Dim_Card").count() == store.dimension("Dim_Card", store.last_commit()).count() > 0
    assert spark.table("gold.Dim_Date").count() == store.dates(store.last_commit()).count() > 0


def test_day_ledger_does_not_depend_on_grouping(spark, sf001, warehouse, tmp_path):
    days = G.next_exports_load(spark, sf001, warehouse=warehouse).cache()
    feeds, store = Feeds(spark, sf001), G.StarStore(spark, warehouse)
    cut = F.to_date(F.lit("2025-06-30"))
    assert days.count() == G.export_days_of(feeds).count()
    assert days.filter((F.col("Run") == 1) != (F.col("ExportDay") <= cut)).count() == 0
    star = store.star()
    sums = days.agg(*[F.sum(c) for c in G.DAY_COUNTS]).first()
    versions = [star[t] for t in G.DIMENSIONS]
    assert tuple(sums) == (
        star.facts.count(), star["Dim_Date"].count(), sum(v.count() for v in versions), sum(v.filter("EndDate IS NOT NULL").count() for v in versions))
    assert G.replay_exports(spark, feeds, store) == [] and store.days(store.last_commit()).count() == days.count()
    other = G.StarStore(spark, str(tmp_path / "other"))
    G.replay_exports(spark, feeds, other, days_per_batch=800)
    regrouped = other.days(other.last_commit()).drop("Run")
    assert regrouped.exceptAll(days.drop("Run")).count() == 0 and regrouped.count() == days.count()


def test_days_that_fail_their_check_load_no_facts(spark, sf001, warehouse):
    report = {r.ExportDay: r for r in G.checked_exports_publish(spark, sf001, warehouse=warehouse).collect()}
    feeds, store = Feeds(spark, sf001), G.StarStore(spark, warehouse)
    staged = {}
    for t in G.daily_payment_batches(feeds).collect():
        staged.setdefault(t["_day"], []).append(t)
    loaded = set()
    for day in sorted(report):
        rows = staged.get(day, [])
        bad = sum(t.FraudScore is not None and not 0 <= t.FraudScore <= 1 for t in rows)
        new = set() if bad else {t.TransactionID for t in rows} - loaded
        loaded |= new
        assert tuple(report[day])[1:] == (len(rows), bad, bad == 0, len(new)), day
    facts = store.star().facts
    assert {r.TransactionID for r in facts.select("TransactionID").collect()} == loaded and facts.count() == len(loaded)
    assert {r.Published for r in report.values()} == {True, False}
    held = spark.read.parquet(f"{warehouse}/gold.db/Held_Back_Transactions")
    assert held.count() == sum(r.StagedRows for r in report.values() if not r.Published)
    violates = ~F.col("FraudScore").between(0, 1)
    assert G.replay_exports(spark, feeds, store, violates=violates) == []


def test_payments_of_one_day_lie_side_by_side(spark):
    values = {"TransactionID": F.lpad(F.col("id").cast("string"), 6, "0"), "Amount": F.lit("5.00"), "TransactionDate": F.lit("2024-01-01"),
              "LoadDate": F.concat(F.lit("2024-02-0"), F.col("id") % 7 + 1, F.lit(" 02:00:00"))}
    payments = spark.range(700).select(*[values.get(c, F.lit("x")).alias(c) for c in PAYMENT_COLUMNS])
    cleansed = S.build_silver_transactions(with_export_day(payments), F.col("_day"), ["_day"])
    days = {}
    for row in cleansed.select("_day", F.spark_partition_id().alias("part")).collect():
        days.setdefault(row.part, []).append(row._day)
    assert sum(map(len, days.values())) == 700 and all(d == sorted(d) for d in days.values())


def test_late_bindings_touch_waiting_facts_only(spark):
    """Fact 1 awaits its card and customer, of which the card arrives; fact 2 awaits nothing."""
    facts = spark.createDataFrame(
        [(1, None, None, 3, ("c", "d", None)), (2, None, 5, 6, None)],
        "TransactionKey long, CustomerKey long, CardKey long, MerchantKey long, Awaits struct<CustomerID string, CardID string, MerchantID string>")
    bindings = spark.createDataFrame([(1, "Dim_Card", 9), (2, "Dim_Customer", 8)], "TransactionKey long, Dimension string, MemberKey long")
    got = {r.TransactionKey: (r.CustomerKey, r.CardKey, r.MerchantKey, r.Awaits and tuple(r.Awaits)) for r in with_bindings(facts, bindings).collect()}
    assert got == {1: (None, 9, 3, ("c", None, None)), 2: (None, 5, 6, None)}
