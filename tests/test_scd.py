"""Type 2 history: the closed-form replay against a day-by-day simulation, and hand-built scenarios."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmart.operators.scd import Scd2Spec, empty_dimension, scd2_apply
from cardmart.plans import gold as G
from cardmart.sources.feeds import Feeds

from compare import assert_same_rows


def _notnull(v):
    return v is not None and v == v


def simulate(rows, spec):
    """Apply batch rows one export day at a time, exactly as the Type 2 rule reads."""
    versions, current = [], {}
    for day in sorted({r["_day"] for r in rows}):
        for r in [r for r in rows if r["_day"] == day]:
            k = r[spec.natural_key]
            if k in current:
                v = versions[current[k]]
                if not any(_notnull(v[c]) and _notnull(r[c]) and v[c] != r[c] for c in spec.tracked):
                    continue
                v["EndDate"], v["IsCurrent"] = day, False
            versions.append({**{c: r[c] for c in (spec.natural_key, *spec.attributes)},
                             "StartDate": day, "EndDate": None, "IsCurrent": True})
            current[k] = len(versions) - 1
    return versions


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("table", ["Dim_Customer", "Dim_Card", "Dim_Merchant"])
def test_replay_matches_day_by_day_simulation(spark, request, which, table):
    feeds = Feeds(spark, request.getfixturevalue(which))
    spec = G.DIMENSIONS[table]
    batches = G.daily_dimension_batches(feeds)[table]
    rows = [r.asDict() for r in batches.collect()]
    expected = simulate(rows, spec)
    got = G.replay_dimension(spark, batches, table)
    cols = [spec.natural_key, *spec.attributes, "StartDate", "EndDate", "IsCurrent"]
    assert_same_rows(got, [tuple(v[c] for c in cols) for v in expected], cols)
    keys = got.select(spec.surrogate_key)
    assert keys.distinct().count() == got.count()
    assert keys.filter(F.col(spec.surrogate_key) <= 0).count() == 0


def test_two_batches_equal_one(spark, sf01):
    """Splitting the export days into two loads gives the same history; keys continue above the first load's."""
    feeds = Feeds(spark, sf01)
    spec = G.CUSTOMER_SPEC
    cut = dt.date(2023, 6, 30)
    all_days = G.daily_dimension_batches(feeds)["Dim_Customer"]
    once = G.replay_dimension(spark, all_days, "Dim_Customer")
    first = G.replay_dimension(spark, all_days.filter(F.col("_day") <= cut), "Dim_Customer")
    second = scd2_apply(first, all_days.filter(F.col("_day") > cut), spec)
    cols = [c for c in spec.columns if c != spec.surrogate_key]
    assert_same_rows(second, [tuple(r) for r in once.select(*cols).collect()], cols)
    first_max = first.agg(F.max(spec.surrogate_key)).first()[0]
    kept = {r[spec.surrogate_key] for r in first.collect()}
    new = second.filter(~F.col(spec.surrogate_key).isin(list(kept)))
    assert new.filter(F.col(spec.surrogate_key) <= first_max).count() == 0
    assert sorted(r[0] for r in new.select(spec.surrogate_key).collect()) == list(
        range(first_max + 1, first_max + 1 + new.count())
    )


SPEC = Scd2Spec("ID", "Key", ("City", "Name"), ("Name", "City", "Email"))
SCHEMA = "ID string, Name string, City string, Email string, _day date"


def _dim(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_scenario_changes_nulls_and_untracked(spark):
    d1, d2 = dt.date(2024, 1, 5), dt.date(2024, 2, 1)
    # Made-up members A-E for the test.
    batch1 = [("A", "Ann", "X", "a@x", d1), ("B", "Bob", "Y", "b@y", d1), ("C", "Cy", "Z", "c@z", d1),
              ("D", "Di", None, "d@w", d1)]
    dim = scd2_apply(empty_dimension(spark, SPEC, _dim(spark, []).schema), _dim(spark, batch1), SPEC)
    assert dim.count() == 4 and dim.filter("IsCurrent").count() == 4
    assert sorted(r.Key for r in dim.collect()) == [1, 2, 3, 4]

    # The same batch again changes nothing.
    again = scd2_apply(dim, _dim(spark, batch1), SPEC)
    assert_same_rows(again, [tuple(r) for r in dim.collect()], SPEC.columns)

    # A moves, B changes an untracked column, C is absent, D gains a city (from null: no change), E is new.
    batch2 = [("A", "Ann", "X2", "a@x", d2), ("B", "Bob", "Y", "new@y", d2), ("D", "Di", "W", "d@w", d2),
              ("E", "Eve", "V", "e@v", d2)]
    dim2 = scd2_apply(dim, _dim(spark, batch2), SPEC)
    rows = {(r.ID, r.StartDate): r for r in dim2.collect()}
    assert rows[("A", d1)].EndDate == d2 and rows[("A", d1)].IsCurrent is False
    assert rows[("A", d2)].IsCurrent and rows[("A", d2)].Key == 5
    assert rows[("E", d2)].Key == 6
    assert rows[("B", d1)].IsCurrent and rows[("B", d1)].Email == "b@y"
    assert rows[("C", d1)].IsCurrent and rows[("D", d1)].IsCurrent and rows[("D", d1)].City is None
    assert len(rows) == 6

    # A later move closes the second version and opens a third with the next key.
    later = dt.date(2024, 3, 1)
    dim3 = scd2_apply(dim2, _dim(spark, [("A", "Ann", "X3", "a@x", later)]), SPEC)
    rows3 = {(r.ID, r.StartDate): r for r in dim3.collect()}
    assert rows3[("A", d2)].EndDate == later and rows3[("A", later)].Key == 7


def test_null_opened_version_ignores_later_values(spark):
    """A version opened with a null tracked value is not changed by a later value in that column."""
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [("A", "Ann", None, None, days[0]), ("A", "Ann", "X", None, days[1]),
            ("A", "Ann", "Y", None, days[2]), ("A", "Bo", "Y", None, days[3])]
    dim = scd2_apply(empty_dimension(spark, SPEC, _dim(spark, []).schema), _dim(spark, rows), SPEC)
    got = sorted((r.StartDate, r.City, r.Name, r.EndDate) for r in dim.collect())
    assert got == [(days[0], None, "Ann", days[3]), (days[3], "Y", "Bo", None)]
