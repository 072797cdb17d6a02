"""Nearest neighbours by cosine, with vantage-point trees.

Vectors are spread over shards of bounded size, and each shard is indexed by a
tree. A node takes one of its vectors as vantage point and parts the others at
their median distance from it. By the triangle inequality, a query's own
distance from the vantage point bounds how near it can be to anything on either
side, and a side that can't hold a better match than those found is left out.
The search is exact, whatever the vectors. In many dimensions distances are
much alike and the bound rarely suffices; it may then be stretched by a
``factor`` above 1, which leaves out more and misses what lies there.

Queries are searched in blocks: all that reach a node are compared with it at
once, go to the nearer side first, and then to the other side if their bound allows it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, stored

#: Vectors that a leaf holds at most.
LEAF = 256
#: Queries that are compared with a leaf at once.
TOGETHER = 1024
#: How far a cosine from a matrix product may be from the score of the same pair.
ROUNDING = 1e-12


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Between the ends of vectors of length one; keeps to the triangle inequality, as the cosine doesn't."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Tree:
    """A vantage-point tree over vectors of length one; of equal matches the first rows count."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.random = vectors, np.random.default_rng(len(vectors))
        self.root = self._grow(np.arange(len(vectors)))

    def _grow(self, rows: np.ndarray):
        """The rows of a leaf, or a vantage point and for each side its tree and range of distances."""
        if len(rows) <= LEAF:
            return np.sort(rows)
        point = self.vectors[self.random.choice(rows)]
        away = _distance(self.vectors[rows] @ point)
        order = np.argsort(away, kind="stable")
        halves = order[: len(rows) // 2], order[len(rows) // 2 :]
        return point, [(self._grow(rows[half]), away[half].min(), away[half].max()) for half in halves]

    def search(
        self, queries: np.ndarray, own: np.ndarray, k: int, factor: float, score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, matching rows and scores: ``k`` for each query, or all but its ``own`` row if there are fewer.

        ``score`` gives the cosines of pairs of a query and a row, by which matches are chosen.
        """
        best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)

        def compare(rows: np.ndarray, asked: np.ndarray) -> None:
            cosines = queries[asked] @ self.vectors[rows].T
            better = cosines.max(axis=1) >= best[asked, -1] - ROUNDING
            asked, cosines = asked[better], cosines[better]
            cosines[own[asked][:, None] == rows] = -np.inf
            least = best[asked, -1]
            if len(rows) > k:
                least = np.maximum(least, np.partition(cosines, -k, axis=1)[:, -k])
            query, row = np.nonzero((cosines >= least[:, None] - ROUNDING) & (cosines > -np.inf))
            # What each query had comes along, so it has k matches or more to choose from.
            scores = np.concatenate([best[asked].ravel(), score(asked[query], rows[row])])
            matches = np.concatenate([found[asked].ravel(), rows[row]])
            query = np.concatenate([np.repeat(np.arange(len(asked)), k), query])
            order = np.lexsort((matches, -scores, query))
            first = order[np.searchsorted(query[order], np.arange(len(asked)))[:, None] + np.arange(k)]
            best[asked], found[asked] = scores[first], matches[first]

        def visit(node, asked: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                for at in range(0, len(asked), TOGETHER):
                    compare(node, asked[at : at + TOGETHER])
                return
            point, sides = node
            away = _distance(queries[asked] @ point)
            bounds = [np.maximum(np.maximum(low - away, away - high), 0) for _, low, high in sides]
            nearer = (bounds[1] < bounds[0]).astype(int)
            for first in (0, 1):
                for side in (first, 1 - first):
                    going = asked[(nearer == first) & (factor * bounds[side] <= _distance(best[asked, -1]) + 1e-6)]
                    if len(going):
                        visit(sides[side][0], going)

        visit(self.root, np.arange(len(queries)))
        query, place = np.nonzero(found >= 0)
        return query, found[query, place], best[query, place]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a common width, each divided by its largest component so that no square overflows."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out / np.abs(out).max(axis=1, keepdims=True)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0, query_block: int = 8_192, shard: int = 16_384
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` rows of ``vectors`` nearest to each query.

    Both tables are results of :func:`directed`. ``score`` is the cosine in
    double precision; ties go to the smaller ``vec_id``. A query's own id is no
    candidate for it, and a query with fewer candidates gets all of them. An
    empty table gives no rows.

    Of equal vectors only the ``k`` + 1 smallest ids can be among the results,
    so a vector that many rows share takes no more room than that.
    """
    blocks, shards = 1 + queries.count() // query_block, 1 + vectors.count() // shard
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = vectors.withColumn("_copy", F.row_number().over(equal)).filter(F.col("_copy") <= k + 1)

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # Both numbers are of one type, as Spark sends an int and an equal long to different partitions.
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("block", "shard")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id", ignore_index=True)
        width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
        wanted, known = _matrix(asked["vector"], width), _matrix(held["vector"], width)
        lengths = [np.sqrt((m * m).sum(axis=1)) for m in (wanted, known)]
        ids = held["vec_id"].to_numpy()
        own = np.searchsorted(ids, asked["vec_id"]).clip(max=len(ids) - 1)
        own = np.where(ids[own] == asked["vec_id"], own, -1)

        def score(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            # Summed in the same order for every pair, so equal vectors score the same in all shards.
            return (wanted[query] * known[row]).sum(axis=1) / (lengths[0][query] * lengths[1][row])

        query, row, scores = Tree(known / lengths[1][:, None]).search(wanted / lengths[0][:, None], own, k, factor, score)
        return pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[query], "vec_id": ids[row], "score": scores})

    found = spread(queries, "block", blocks, "shard", shards).cogroup(spread(candidates, "shard", shards, "block", blocks)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def directed(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the embeddings that have a direction.

    Those that are null or zero, or hold null or non-finite components, are
    left out, as are rows without an id. An id on several rows stands for the least of their vectors.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return embeddings.filter(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = stored(directed(read_table(spark, folder, "embeddings")), "directed-vectors")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
