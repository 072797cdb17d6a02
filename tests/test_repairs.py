"""Repaired facts and updated reports, against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.plans import fact_repair, report_updates, reports
from cardmart.plans import gold as G
from cardmart.plans.silver import Silver
from cardmart.plans.star import FACTS, Star, read_star
from cardmart.plans.next_load import load_next
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import Warehouse


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_facts_are_repaired(spark, request, warehouse, folder):
    folder = request.getfixturevalue(folder)
    star = read_star(spark, folder)
    facts = sorted(star.facts.collect(), key=lambda f: f.TransactionKey)
    owner = {c.CardKey: c.CustomerID for c in star["Dim_Card"].collect()}
    versions, known = defaultdict(list), set()
    for c in star["Dim_Customer"].collect():
        versions[c.CustomerID].append((int(c.StartDate.strftime("%Y%m%d")), c.CustomerKey))
        known.add(c.CustomerKey)
    wanted, seen = set(), set()
    for f in facts:
        if f.TransactionID in seen:
            continue
        seen.add(f.TransactionID)
        key, choices = f.CustomerKey, versions[owner.get(f.CardKey)]
        if key not in known and choices:
            valid = [v for v in choices if f.DateKey is not None and v[0] <= f.DateKey]
            key = max(valid)[1] if valid else max(k for start, k in choices if start == min(choices)[0])
        wanted.add((f.TransactionKey, f.TransactionID, key, key != f.CustomerKey))
    got = [tuple(r) for r in fact_repair.stored_fact_repair(spark, folder, warehouse).collect()]
    assert len(got) == len(wanted) and set(got) == wanted

    wh = Warehouse(spark, warehouse)
    repaired = Star({**star.tables, FACTS: wh.read("gold.Fact_Transactions").drop("Rebound"), "Dim_Date": wh.read("gold.Dim_Date")}, star.stored_names)
    assert wh.read("gold.Removed_Transactions").count() == len(facts) - len(wanted)
    assert repaired.facts.filter("DateKey IS NOT NULL").join(repaired["Dim_Date"], "DateKey", "left_anti").count() == 0
    again = fact_repair.repair_facts(repaired, Warehouse(spark, f"{warehouse}/again"))
    assert again.count() == len(wanted) and again.filter("Rebound").count() == 0


def test_reports_follow_new_facts(spark, sf001, warehouse):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in report_updates.report_tables_update(spark, sf001, warehouse=warehouse).collect()}
    store, before = G.StarStore(spark, warehouse), read_star(spark, sf001)
    new = store.wh.read_batch(store.name(FACTS), 2)
    parts = [(before.facts, before), (new, store.star())]
    wanted, customers = defaultdict(Counter), defaultdict(set)
    for at, (facts, star) in enumerate(parts):
        ids = dict(star["Dim_Customer"].select("CustomerKey", "CustomerID").collect())
        tables = {d: {r[k]: r for r in star[d].collect()} for k, d in report_updates.DIMENSION_OF.items()}
        for f in facts.collect():
            row = {}
            for key, dimension in report_updates.DIMENSION_OF.items():
                found = tables[dimension].get(f[key])
                row |= found.asDict() if found else {}
            row |= {c: f[c] for c in ("Channel", "SpendCategory")}
            for report in reports.REPORTS:
                texts = [None if row.get(g) is None else str(row[g]).lower() if isinstance(row[g], bool) else str(row[g]) for g in report.groups]
                group = (report.name, *texts, *[None] * (2 - len(texts)))
                wanted[group].update({"n": 1, "amount": f.Amount, "fraud": bool(f.IsFraud), "new": at})
                customers[group] |= {ids[f.CustomerKey]} if f.CustomerKey in ids else set()
    assert {g: v[:4] for g, v in got.items()} == {g: (v["n"], v["amount"], v["fraud"], v["new"]) for g, v in wanted.items()}
    assert all(abs(v[4] - len(customers[g])) <= 0.05 * len(customers[g]) for g, v in got.items())

    load_next(store, Silver(Feeds(spark, sf001)), DEFAULT_AS_OF)
    later = report_updates.update_reports(store, 2).select(*report_updates.GROUPS, "Transactions", "NewTransactions", F.hll_sketch_estimate("Customers"))
    assert {tuple(r)[:3]: (r[3], r[4], float(r[5])) for r in later.collect()} == {g: (v[0], v[3], v[4]) for g, v in got.items()}
