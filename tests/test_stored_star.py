"""Faults in a stored star, against plain Python over the same rows."""

from collections import defaultdict

from cardmart.plans import stored_star as R
from cardmart.plans.star import DIMENSION_OF, MEMBER_OF, read_star


def by_member(rows):
    members = defaultdict(list)
    for r in rows:
        members[r.Dimension, r.MemberID].append(r)
    return members


def test_orphans_are_the_members_without_a_current_version(spark, sf001):
    members = by_member(R.member_versions(read_star(spark, sf001)).collect())
    wanted = {k: len(v) for k, v in members.items() if not any(r.IsCurrent for r in v)}
    got = R.dimension_orphan_members(spark, sf001).collect()
    assert wanted and {(r.Dimension, r.MemberID): r.Versions for r in got} == wanted


def test_strict_keys_name_every_fault(spark, sf001):
    star = read_star(spark, sf001)
    known = {c: {r[0] for r in star[t].select(c).collect()} for c, t in DIMENSION_OF.items()}
    facts = spark.read.parquet(f"{sf001}/stored_fact_transactions.parquet").collect()
    wanted = {(f.TransactionKey, c, "NULL_KEY" if f[c] is None else "UNKNOWN_KEY") for f in facts for c in known if f[c] not in known[c]}
    got = R.fact_key_integrity_strict(spark, sf001).collect()
    assert wanted and len(got) == len(wanted) and {(r.TransactionKey, r.KeyColumn, r.Problem) for r in got} == wanted


def test_repair_leaves_one_unbroken_history(spark, sf001, warehouse):
    report = R.dimension_history_repair(spark, sf001, warehouse)
    for versions in by_member(report.collect()).values():
        versions.sort(key=lambda r: (r.StartDate, r.MemberKey))
        assert [r.IsCurrent for r in versions] == [False] * (len(versions) - 1) + [True]
        assert [r.EndDate for r in versions] == [r.StartDate for r in versions[1:]] + [None]
    assert report.filter("Changed").count() > 0
    assert R.repaired_history(report.drop("Changed")).filter("Changed").count() == 0
    assert spark.read.parquet(f"{warehouse}/gold.db/Dim_Card").count() == report.filter("Dimension = 'Dim_Card'").count()
