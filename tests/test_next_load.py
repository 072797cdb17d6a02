"""Loads that go on with a stored star, against plain Python over the same rows."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.plans import gold as G
from cardmart.plans import history, late_members, next_load
from cardmart.plans.silver import Silver
from cardmart.plans.star import read_star
from cardmart.sources.feeds import Feeds

ENTITIES = {"Dim_Customer": "customers", "Dim_Card": "cards", "Dim_Merchant": "merchants"}
DAY = next_load.as_day(DEFAULT_AS_OF)


def changed(old, new, tracked):
    return any(old[c] is not None and new[c] is not None and old[c] != new[c] for c in tracked)


def updated_by_hand(star, silver):
    """All versions after the update, as (dimension, key, member, start, end, current)."""
    out = set()
    for table, spec in G.DIMENSIONS.items():
        batch = {r[spec.natural_key]: r for r in silver.table(ENTITIES[table]).collect()}
        current, versions = set(), star[table].collect()
        for v in versions:
            member, end, is_current = v[spec.natural_key], v.EndDate, v.IsCurrent
            if is_current and member in batch and changed(v, batch[member], spec.tracked):
                end, is_current = DAY, False
            if is_current:
                current.add(member)
            out.add((table, v[spec.surrogate_key], member, v.StartDate, end, is_current))
        last = max((v[spec.surrogate_key] for v in versions), default=0)
        out |= {(table, last + i, member, DAY, None, True) for i, member in enumerate(sorted(set(batch) - current), 1)}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dimensions_are_updated_version_by_version(spark, request, warehouse, folder):
    folder = request.getfixturevalue(folder)
    got = [tuple(r) for r in next_load.stored_dimensions_update(spark, folder, warehouse=warehouse).collect()]
    wanted = updated_by_hand(read_star(spark, folder), Silver(Feeds(spark, folder)))
    assert len(got) == len(wanted) and set(got) == wanted


def test_next_load_appends_once(spark, sf001, warehouse):
    facts = next_load.warehouse_next_load(spark, sf001, warehouse=warehouse).collect()
    star, silver = read_star(spark, sf001), Silver(Feeds(spark, sf001))
    store = G.StarStore(spark, warehouse)
    keys = {}
    for table, key, member, _, _, current in updated_by_hand(star, silver):
        if current:
            keys[table, member] = max(key, keys.get((table, member), 0))
    stored = {r.TransactionID for r in star.facts.select("TransactionID").collect()}
    wanted = {
        t.TransactionID: (keys.get(("Dim_Customer", t.CustomerID)), keys.get(("Dim_Card", t.CardID)), keys.get(("Dim_Merchant", t.MerchantID)),
                          int(t.TransactionDate.strftime("%Y%m%d")), t.Amount, t.IsFraud)
        for t in silver.transactions.collect() if t.TransactionID not in stored}
    assert len(facts) == len(wanted)
    assert {f.TransactionID: (f.CustomerKey, f.CardKey, f.MerchantKey, f.DateKey, f.Amount, f.IsFraud) for f in facts} == wanted
    last = star.facts.agg(F.max("TransactionKey")).first()[0]
    assert len({f.TransactionKey for f in facts}) == len(facts) and min(f.TransactionKey for f in facts) > last

    again = next_load.load_next(store, silver, DEFAULT_AS_OF)
    assert set(again.new_rows.values()) == {0}
    after = store.star()
    assert after.facts.count() == star.facts.count() + len(facts) == spark.table("gold.Fact_Transactions").count()
    dates = {r.DateKey for r in star["Dim_Date"].collect()} | {r.DateKey for r in silver.dates.collect()}
    assert sorted(r.DateKey for r in after["Dim_Date"].collect()) == sorted(dates)


def test_late_members_bind_once_and_leave_other_partitions(spark, sf001, warehouse):
    store = G.StarStore(spark, warehouse)
    G.replay_exports(spark, Feeds(spark, sf001), store, days_per_batch=650)
    before = {f.TransactionID: f for f in store.facts(store.last_commit(), keep_batch=True).collect()}
    versions = defaultdict(list)
    star = store.star()
    for table, spec in G.DIMENSIONS.items():
        for v in star[table].collect():
            versions[table, v[spec.natural_key]].append((v.StartDate, v[spec.surrogate_key]))
    members = {r.TransactionID: r for r in history.replayed_loads(Feeds(spark, sf001)).collect()}
    wanted = {(t, table): min(versions[table, members[t][spec.natural_key]]) for t, f in before.items() for table, spec in G.DIMENSIONS.items()
              if f[spec.surrogate_key] is None and versions[table, members[t][spec.natural_key]]}
    folders = {f"Batch={b}": os.listdir(f"{warehouse}/gold.db/Fact_Transactions/Batch={b}") for b in {f.Batch for f in before.values()}}

    got = late_members.bind_late_members(store).collect()
    assert wanted and {(b.TransactionID, b.Dimension): (b.VersionStart, b.MemberKey) for b in got} == wanted and len(got) == len(wanted)
    assert all(b.VersionStart > b.LoadedOn for b in got)
    after = {f.TransactionID: f for f in store.facts(store.last_commit(), keep_batch=True).collect()}
    assert len(after) == len(before) == spark.table("gold.Fact_Transactions").count()
    for t, old in before.items():
        keys = {spec.surrogate_key: wanted[t, table][1] for table, spec in G.DIMENSIONS.items() if (t, table) in wanted}
        ignored = {"Batch", "Awaits"}
        assert {c: v for c, v in after[t].asDict().items() if c not in ignored} == {c: v for c, v in (old.asDict() | keys).items() if c not in ignored}
    assert all(os.listdir(f"{warehouse}/gold.db/Fact_Transactions/{f}") == files for f, files in folders.items())
    untouched = {f.Batch for f in before.values()} - {b.Batch for b in got}
    assert untouched <= {f.Batch for f in after.values()}
    last = store.last_commit()
    assert late_members.bind_late_members(store).count() == 0 and store.last_commit() == last


def test_history_with_nulls_equals_a_replay_by_hand(spark, sf001):
    feeds, wanted = Feeds(spark, sf001), set()
    for table, batches in G.daily_dimension_batches(feeds).items():
        spec, current = G.DIMENSIONS[table], {}
        for row in sorted(batches.collect(), key=lambda r: r["_day"]):
            member, values = row[spec.natural_key], [row[c] for c in spec.tracked]
            start, old, null_only = current.get(member, (None, None, False))
            if values == old:
                continue
            if old is not None:
                wanted.add((table, member, start, row["_day"], False, null_only))
            only = old is not None and all(a == b or a is None or b is None for a, b in zip(old, values, strict=True))
            current[member] = (row["_day"], values, only)
        wanted |= {(table, member, start, None, True, only) for member, (start, _, only) in current.items()}
    got = [tuple(r) for r in history.null_safe_dimension_history(spark, sf001).collect()]
    assert len(got) == len(wanted) and set(got) == wanted and any(r[5] for r in got)
