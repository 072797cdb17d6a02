"""Nearest neighbours against comparing every pair, on vectors made up here."""

import numpy as np
import pytest

from cardmart.llm.vantage_points import directed, nearest

SCHEMA = "vec_id long, embedding array<float>, query_id string"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = [(i, [float(x) for x in centres[i % 12] + random.normal(size=16)], "extra") for i in range(1500)]
    same = vectors[7][1]
    vectors += [(1500 + i, same, "copy") for i in range(200)] + [vectors[3]]
    odd = [None, [], [0.0] * 16, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [3e38, 3e38], [1e-30]]
    return vectors + [(1700 + i, vector, "odd") for i, vector in enumerate(odd)] + [(None, same, "odd")]


def by_comparing_all(rows, k, digits=9):
    known = {i: v for i, v, _ in rows if i is not None and v and any(v) and all(x is not None and np.isfinite(x) for x in v)}
    matrix, ids = np.zeros((len(known), 16)), np.array(sorted(known))
    for row, i in zip(matrix, ids, strict=True):
        row[: len(known[i])] = np.array(known[i], dtype=np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    wanted = {}
    for query in np.flatnonzero(ids % 50 == 0):
        cosines = np.round(matrix @ matrix[query], digits)
        best = [i for i in np.lexsort((ids, -cosines)) if i != query][:k]
        wanted[int(ids[query])] = [(int(ids[i]), float(cosines[i])) for i in best]
    return wanted


def found(spark, rows, **options):
    vectors = directed(spark.createDataFrame(rows, SCHEMA).repartition(3)).cache()
    out = {}
    for r in nearest(vectors, vectors.filter("vec_id % 50 = 0"), **options).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, round(r.score, 9)))
    return out


def test_factor_one_is_exact_over_several_shards(spark, rows):
    assert found(spark, rows, factor=1.0, query_block=20, shard=700) == by_comparing_all(rows, 5)


def test_the_usual_factor_finds_nine_in_ten(spark, rows):
    wanted, got = by_comparing_all(rows, 5), found(spark, rows)
    hits = sum(len(set(got[query]) & set(best)) for query, best in wanted.items())
    assert hits >= 0.9 * sum(map(len, wanted.values()))


def test_every_shard_is_searched_in_many_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark, rows, query_block=10, shard=300) == by_comparing_all(rows, 5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("spread", [1.0, 1e-6])
def test_vectors_without_clusters_are_all_found(spark, spread):
    random = np.random.default_rng(8)
    rows = [(i, [float(x) for x in 1 - spread + spread * random.normal(size=16)], "scattered") for i in range(3000)]
    wanted, got = by_comparing_all(rows, 5, digits=16), found(spark, rows)
    hits = sum(len({i for i, _ in got[query]} & {i for i, _ in best}) for query, best in wanted.items())
    assert hits >= 0.99 * sum(map(len, wanted.values()))


def test_few_or_no_candidates(spark, rows):
    assert found(spark, rows[50:53]) == {50: by_comparing_all(rows[50:53], 5)[50]}
    assert found(spark, rows[50:51]) == {}
    assert found(spark, []) == {}
