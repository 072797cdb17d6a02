"""Dense keys, point-in-time lookup and connected components against brute-force versions."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.operators.asof import attach_versions
from cardmart.operators.cleanse import keep_survivor
from cardmart.operators.graph import connected_components
from cardmart.operators.keys import assign_dense_keys


@settings(max_examples=5, deadline=None)
@given(
    ids=st.lists(st.text(alphabet="abcXYZ09 é", min_size=0, max_size=6), min_size=0, max_size=60, unique=True),
    parts=st.integers(min_value=1, max_value=7),
    offset=st.integers(min_value=0, max_value=10**12),
)
def test_dense_keys_follow_code_point_order(spark, ids, parts, offset):
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(parts)
    got = {r.id: r.k for r in assign_dense_keys(df, ["id"], "k", offset).collect()}
    expected = {v: offset + n for n, v in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")), start=1)}
    assert got == expected


def test_dense_keys_ignore_input_order(spark):
    rows = [(f"C{i:05d}", i % 7) for i in range(500)]
    random.Random(7).shuffle(rows)
    a = assign_dense_keys(spark.createDataFrame(rows, "id string, g int").repartition(9, "g"), ["id"], "k", 5)
    b = assign_dense_keys(spark.createDataFrame(sorted(rows), "id string, g int").coalesce(1), ["id"], "k", 5)
    assert sorted(map(tuple, a.select("id", "k").collect())) == sorted(map(tuple, b.select("id", "k").collect()))


def test_survivor_does_not_depend_on_partitioning(spark):
    # Made-up rows: many copies per key with ties on the ordering column.
    rows = [(f"K{i % 13}", f"2024-01-0{1 + i % 3}", f"v{(i * 7) % 11}", None if i % 5 == 0 else f"w{i % 4}")
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, LoadDate string, a string, b string")
    one = sorted(map(tuple, keep_survivor(df.coalesce(1), ["k"]).collect()))
    many = sorted(map(tuple, keep_survivor(df.repartition(11), ["k"]).collect()))
    assert one == many
    expected = []
    for k in sorted({r[0] for r in rows}):
        group = [r for r in rows if r[0] == k]
        latest = max(r[1] for r in group)
        best = min((r for r in group if r[1] == latest), key=lambda r: ((r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or "")))
        expected.append(best)
    assert one == sorted(expected)


def test_attach_versions_matches_brute_force(spark):
    d = dt.date(2024, 1, 1)
    versions = [("M1", d, d + dt.timedelta(10), "LOW"), ("M1", d + dt.timedelta(10), d + dt.timedelta(20), "HIGH"),
                ("M1", d + dt.timedelta(20), None, "MEDIUM"), ("M2", d + dt.timedelta(5), None, "HIGH")]
    events = [(f"T{i}", m, d + dt.timedelta(i % 30 - 3)) for i, m in enumerate(["M1", "M2", "M3"] * 40)]
    v = spark.createDataFrame(versions, "k string, StartDate date, EndDate date, Risk string")
    e = spark.createDataFrame(events, "id string, k string, at date")
    got = {r.id: r.Risk for r in attach_versions(e, v, "k", "at", ["Risk"]).collect()}
    for tid, k, at in events:
        hit = [r for kk, s, end, r in versions if kk == k and s <= at and (end is None or at < end)]
        assert got[tid] == (hit[0] if hit else None), tid


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    # A long chain (many label hops), a star, a cycle and random pairs.
    edges = [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)]
    edges += [("H000", f"S{i:02d}") for i in range(15)]
    edges += [("Y1", "Y2"), ("Y2", "Y3"), ("Y3", "Y1"), ("Z1", "Z1")]
    edges += [(f"R{rnd.randint(0, 30)}", f"R{rnd.randint(0, 30)}") for _ in range(25)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    expected = union_find([(a, b) for a, b in edges if a != b])
    assert got == expected


def test_connected_components_of_no_edges(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert connected_components(empty).count() == 0


def test_attach_versions_shuffles_events_once(spark):
    """One join by key; of two versions that start on one day, the one still open covers it."""
    d = dt.date(2024, 1, 1)
    v = spark.createDataFrame([("M1", d, None, "NEW"), ("M1", d, d, "OLD")], "k string, StartDate date, EndDate date, Risk string")
    e = spark.createDataFrame([("T1", "M1", d), ("T2", None, d), ("T3", "M1", None)], "id string, k string, at date")
    bound = attach_versions(e, v, "k", "at", ["Risk"])
    assert {r.id: r.Risk for r in bound.collect()} == {"T1": "NEW", "T2": None, "T3": None}
    plan = bound._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Window" not in plan
