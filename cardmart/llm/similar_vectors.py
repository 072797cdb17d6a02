"""Exact top-k search by inner product, with MaxScore over an inverted index.

Vector components become whole numbers, and each dimension acts as a query
term with a bound on what it can add to a score. Terms are split by these
bounds: those whose bounds together cannot lift a vector among the best k are
non-essential. Only the postings of the essential terms are traversed, and the
other terms are probed for vectors that still compete.

A dimension has two postings per shard: its highest values, for queries that
weigh it positively, and its lowest, for the others. A vector outside a
posting scores at most the posting's edge there, which keeps postings short
for dense vectors too.

Queries are cut into blocks and candidates into shards of bounded size, each
pair is one task, and the best k of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, stored

#: Share of a shard's vectors in a posting.
POSTED = 0.2


class Shard:
    """Inverted index over whole-number vectors, sorted by ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.least, self.most = self.vectors.min(axis=0), self.vectors.max(axis=0)
        self.low, self.high = np.quantile(self.vectors, [POSTED, 1 - POSTED], axis=0, method="nearest")
        columns = range(vectors.shape[1])
        self.lowest = [np.flatnonzero(self.vectors[:, d] < self.low[d]) for d in columns]
        self.highest = [np.flatnonzero(self.vectors[:, d] > self.high[d]) for d in columns]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors but the query's own, ties to the smaller id."""
        edge = np.where(query > 0, self.high, self.low)
        bounds = (query * (np.where(query > 0, self.most, self.least) - edge)).astype(float)
        base, by_bound = float(query @ edge), np.argsort(bounds)
        # A first threshold from vectors that are strong in the strongest terms.
        strong = by_bound[-4:]
        seeds = np.unique(np.concatenate([(self.highest if query[d] > 0 else self.lowest)[d][: 16 * k] for d in strong]))
        seeds = seeds[self.ids[seeds] != query_id]
        scores = np.sort(self.vectors[seeds] @ query)
        threshold = float(scores[-k]) if len(scores) >= k else -np.inf
        reach = base + np.cumsum(bounds[by_bound])
        cut = int(np.searchsorted(reach, threshold, side="left"))
        others, essential = by_bound[:cut], by_bound[cut:]

        found, touched = np.zeros(len(self.ids)), np.zeros(len(self.ids), dtype=bool)
        for d in essential:
            rows = (self.highest if query[d] > 0 else self.lowest)[d]
            found[rows] += query[d] * (self.vectors[rows, d] - edge[d])
            touched[rows] = True
        rest = float(bounds[others].sum())
        rows = np.flatnonzero((touched | (base + rest >= threshold)) & (base + found + rest >= threshold))
        found = found[rows]
        for d in others[::-1]:
            if len(rows) <= 8 * k:
                break
            found += np.maximum(query[d] * (self.vectors[rows, d] - edge[d]), 0)
            rest -= bounds[d]
            competes = base + found + rest >= threshold
            rows, found = rows[competes], found[competes]
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width), dtype=np.int64)
    for row, value in zip(out, values, strict=True):
        row[: len(value)] = value
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = 2048, shard: int = 16_384) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the best ``k`` rows of ``vectors`` for each query.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers
    (shorter arrays count as filled up with zeros). A query's own id is no
    candidate for it. A query with fewer candidates gets all of them.
    """
    blocks, shards = 1 + queries.count() // query_block, 1 + vectors.count() // shard

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(held):
            width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
            index = Shard(held["vec_id"].to_numpy(), _matrix(held["vector"], width))
            for query_id, query in zip(asked["vec_id"], _matrix(asked["vector"], width), strict=True):
                ids, scores = index.search(query_id, query, k)
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked = spread(queries, "block", blocks, "shard", shards).groupBy("block", "shard")
    held = spread(vectors, "shard", shards, "block", blocks).groupBy("block", "shard")
    found = asked.cogroup(held).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(``scale`` * x).

    Vectors that are null or hold null or non-finite components are left out,
    as are rows without an id; rows repeated in full count once.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")).distinct()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = stored(whole_vectors(read_table(spark, folder, "embeddings")), "whole-vectors")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
