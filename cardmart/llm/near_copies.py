"""Groups of documents whose word shingles overlap almost completely.

Two documents link when the Jaccard similarity of their sets of word shingles
(runs of a few words) reaches a threshold; groups are the connected components. Linked sets
must share rare tokens near the front of both under any global order of the
tokens, which is checked under several orders before any pair is compared:

1. By hash: each set puts forward its first tokens. A linked pair shares
   several of these, not only one.
2. By frequency, rarest first, among the tokens put forward. Most documents
   have so many tokens of their own here that they drop out; a passage that
   many documents share comes last and brings nobody together.
3. By outline, about one bit for each token. Outlines of linked sets differ in
   few bits, so documents that only share a phrase part here.
4. Documents that still meet form families. Within a family a pair must share
   a front token under further hash orders, and is then compared in full.

Without the outlines, chains of chance phrases would join ever more unrelated
documents into one family as a corpus grows. Equal sets count as one from the
first step on. Postings travel as packed arrays, so a shuffle moves few rows.
Families of more than ``FAMILY`` sets are compared in pairs of blocks, so no
task holds more than two blocks; so are the outlines at tokens of more than ``MEETING`` sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, small, stored
from cardmart.operators.graph import connected_components

#: Sets of a family that one task compares.
FAMILY = 2048
#: Outlines at one token that one task compares.
MEETING = 16_384
#: Sets at a token up to which all their pairs are compared at once.
FEW = 32
#: Postings put together before they are sorted and sent.
BATCH = 2_000_000

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Multipliers that turn token hashes into further global orders.
ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def shingles(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z in lower case; a shorter text is one run."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)] if found else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    last = len(found) - words + 1
    run = hashes[:last].copy()
    for i in range(1, words):
        run = (run ^ (run >> np.uint64(31))) * MIX + hashes[i : i + last]
    run = (run ^ (run >> np.uint64(29))) * MIX
    return np.unique(run ^ (run >> np.uint64(32)))


def least_shared(size, percent: int):
    """Tokens that a set of this size shares with any set it links to."""
    return -(-size * percent // 100)


def _shared_in_front(size, percent: int):
    """Tokens that linked sets share among the tokens they put forward; grows with the size."""
    return 1 + (size - least_shared(size, percent)) // 2


def _put_forward(size, percent: int):
    return size - least_shared(size, percent) + _shared_in_front(size, percent)


def _key(tokens: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _level(size: int) -> int:
    """Outlines of a level have 2 ** level bits, as many as the largest set there has tokens and 64 at least."""
    return max(int(size - 1).bit_length(), 6)


def outlines(tokens: np.ndarray, percent: int) -> list[dict]:
    """``level`` and ``bits`` for each level at which sets that may link with this one have outlines.

    A bit tells whether an odd number of tokens falls on it, so two outlines
    differ in no more bits than their sets differ in tokens.
    """
    found = []
    for level in range(_level(least_shared(len(tokens), percent)), _level(len(tokens)) + 1) if len(tokens) else ():
        places = (tokens & np.uint64((1 << level) - 1)).astype(np.int64)
        found.append({"level": level, "bits": np.packbits(np.bincount(places, minlength=1 << level) & 1).tobytes()})
    return found


def shingle_sets(docs: DataFrame, percent: int, words: int = 4) -> DataFrame:
    """One row for each document, with its set of shingles in short.

    ``doc_id``, the set's size ``n``, its ``key`` (equal for equal sets; null
    for an empty one), the ``front`` it puts forward and its ``outlines``.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": [len(s) for s in sets], "key": pd.array([_key(s) for s in sets], dtype="Int64"),
                "front": [s[: _put_forward(len(s), percent)].tobytes() for s in sets],
                "outlines": [outlines(s, percent) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(
        build, "doc_id long, n long, key long, front binary, outlines array<struct<level:int,bits:binary>>")


POSTING = np.dtype([("token", "<u4"), ("key", "<i8"), ("n", "<u4")])
SHARED = np.dtype([("token", "<u8"), ("key", "<i8"), ("n", "<u4"), ("uses", "<u4")])


def _dealt(rows: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """One row for each part, with the part's records packed."""
    order = np.argsort(part, kind="stable")
    rows, part = rows[order], part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(starts[1:], len(part))[: len(starts)]
    return pd.DataFrame({"part": part[starts].astype("int64"), "rows": [rows[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})


def _unpacked(group: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(group["rows"]), dtype=kind)


def front_tokens(sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """``token`` and ``key`` for the rare tokens by which sets may link, as the first two orders leave them."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, seen, held = [], set(), 0

        def sent() -> pd.DataFrame:
            sizes = np.array([len(tokens) for tokens, _, _ in waiting])
            tokens = np.concatenate([tokens for tokens, _, _ in waiting])
            rows = np.empty(len(tokens), dtype=POSTING)
            # Half of a token's bits do: tokens mistaken for one another only add a comparison.
            rows["token"] = (tokens * ORDERS[0]) >> np.uint64(32)
            rows["key"] = np.repeat([key for _, key, _ in waiting], sizes)
            rows["n"] = np.repeat([n for _, _, n in waiting], sizes)
            return _dealt(rows, (tokens % np.uint64(parts)).astype(np.int64))

        for batch in batches:
            for key, n, front in zip(batch["key"], batch["n"], batch["front"], strict=True):
                if key not in seen:
                    seen.add(key)
                    waiting.append((np.frombuffer(front, dtype="<u8"), key, n))
                    held += len(front) // 8
                if held >= BATCH:
                    yield sent()
                    waiting, seen, held = [], set(), 0
        if waiting:
            yield sent()

    def count_uses(group: pd.DataFrame) -> pd.DataFrame:
        rows = _unpacked(group, POSTING)
        rows = rows[np.lexsort((rows["key"], rows["token"]))]
        rows = rows[np.append(True, (np.diff(rows["token"]) != 0) | (rows["key"][1:] != rows["key"][:-1]))]
        _, token, uses = np.unique(rows["token"], return_inverse=True, return_counts=True)
        uses = uses[token]
        rows, uses = rows[uses > 1], uses[uses > 1]
        out = np.empty(len(rows), dtype=SHARED)
        out["token"] = rows["token"].astype(np.uint64) | np.uint64(int(group["part"].iloc[0]) << 32)
        out["key"], out["n"], out["uses"] = rows["key"], rows["n"], uses
        return _dealt(out, out["key"] % parts)

    def rarest(group: pd.DataFrame) -> pd.DataFrame:
        rows = _unpacked(group, SHARED)
        rows = rows[np.lexsort((rows["token"], rows["uses"], rows["key"]))]
        starts = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1])) if len(rows) else np.zeros(0, dtype=int)
        counts = np.diff(np.append(starts, len(rows)))
        n = rows["n"][starts].astype(np.int64)
        # The smallest partner decides how many tokens are sure to be shared.
        front, needed = _put_forward(n, percent), _shared_in_front(least_shared(n, percent), percent)
        own = front - counts
        keep = np.repeat(front - needed + 1 - own, counts) > np.arange(len(rows)) - np.repeat(starts, counts)
        return pd.DataFrame({"token": rows["token"][keep].astype(np.int64), "key": rows["key"][keep]})

    fronts = sets.filter("key IS NOT NULL").select("key", "n", "front")
    packed = "part long, rows binary"
    return fronts.mapInPandas(send, packed).groupBy("part").applyInPandas(count_uses, packed).groupBy("part").applyInPandas(
        rarest, "token long, key long")


def _block_pairs(blocks: str) -> Column:
    """The pairs of blocks in which a row meets every row of its group, the group being dealt into ``blocks`` by key."""
    block = F.pmod(F.xxhash64("key"), F.col(blocks))
    return F.transform(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda other: F.struct(
        F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))


def similar_outlines(place: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at one ``place`` whose outlines allow a link, enough to connect all such rows there.

    Rows are sorted by place, and their ``bits`` are of one level.
    """
    def alike(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        # Linked sets differ in at most this share of their summed sizes.
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])

    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    counts = np.diff(np.append(starts, len(place)))
    few = np.repeat(counts <= FEW, counts)
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for step in range(1, FEW):
        a = np.flatnonzero((place[step:] == place[:-step]) & few[step:])
        a = a[alike(a, a + step)]
        left.append(a)
        right.append(a + step)
    for start, count in zip(starts[counts > FEW], counts[counts > FEW], strict=True):
        waiting, queue = np.arange(start, start + count), []
        while len(waiting):
            if not queue:
                queue, waiting = [waiting[0]], waiting[1:]
            row = queue.pop()
            met = alike(row, waiting)
            left.append(np.full(np.count_nonzero(met), row))
            right.append(waiting[met])
            queue.extend(waiting[met])
            waiting = waiting[~met]
    return np.concatenate(left), np.concatenate(right)


def _least_met(keys: np.ndarray, others: np.ndarray) -> pd.DataFrame:
    """Each key with the least one that these pairs connect it to, so groups take one row for each member."""
    known, ends = np.unique(np.concatenate([keys, others]), return_inverse=True)
    a, b = ends[: len(keys)], ends[len(keys) :]
    least = np.arange(len(known))
    while (least[a] != least[b]).any():
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        least = least[least]
    met = least != np.arange(len(known))
    return pd.DataFrame({"key": known[met], "other": known[least[met]]})


def meetings(tokens: DataFrame, sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """``key`` and ``other`` of sets that share a token of ``tokens`` and have similar outlines, enough to connect all such sets."""
    shared = tokens.groupBy("token").agg(
        F.min("key").alias("_first"), F.max("key").alias("_last"), F.count(F.lit(1)).alias("_sets"), F.expr("bit_xor(xxhash64(key))").alias("_all"))
    # Of tokens that the same sets share, one will do.
    shared = shared.filter("_first <> _last").groupBy("_first", "_last", "_sets", "_all").agg(F.min("token").alias("token")).select(
        "token", F.ceil(F.col("_sets") / MEETING).alias("blocks"))
    short = sets.filter("key IS NOT NULL").groupBy("key").agg(F.first("n").alias("n"), F.first("outlines").alias("outlines"))
    dealt = tokens.join(shared, "token").join(short, "key").select("token", "key", "n", "outlines", F.explode(_block_pairs("blocks")).alias("pair"))
    dealt = dealt.select("key", "n", F.xxhash64("token", "pair").alias("place"), F.explode("outlines").alias("outline")).select(
        "key", "n", "place", "outline.*", F.pmod("place", F.lit(parts)).alias("part"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        met = []
        for _, rows in group.sort_values("place").groupby("level"):
            keys, bits = rows["key"].to_numpy(), np.frombuffer(b"".join(rows["bits"]), dtype="<u8").reshape(len(rows), -1)
            a, b = similar_outlines(rows["place"].to_numpy(), rows["n"].to_numpy(), bits, percent)
            met.append((keys[a], keys[b]))
        return _least_met(*map(np.concatenate, zip(*met, strict=True)))

    return dealt.groupBy("part").applyInPandas(compare, "key long, other long")


def links_within(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every group of linked sets, found from one set to the next."""
    sizes = np.array([len(s) for s in sets])
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    front = sizes - least_shared(sizes, percent) + 1
    fronts = []
    for order in ORDERS:
        ranks = np.argsort(np.argsort(tokens * order))[ids]
        fronts.append([ids[a:b][np.argpartition(ranks[a:b], f - 1)[:f]] for a, b, f in zip(starts, ends, front, strict=True)])
    packed = [(np.concatenate(f), np.cumsum(front) - front) for f in fronts]
    waiting, found = np.ones(len(sets), dtype=bool), []
    mark = np.zeros(len(tokens), dtype=bool)
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed], queue = False, [seed]
        while queue:
            i = queue.pop()
            candidates = waiting & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            for own, (others, at) in zip(fronts, packed, strict=True):
                if not candidates.any():
                    break
                mark[own[i]] = True
                candidates &= np.logical_or.reduceat(mark[others], at)
                mark[own[i]] = False
            mark[ids[starts[i] : ends[i]]] = True
            for j in np.flatnonzero(candidates):
                shared = np.count_nonzero(mark[ids[starts[j] : ends[j]]])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append((int(keys[i]), int(keys[j])))
                    waiting[j] = False
                    queue.append(int(j))
            mark[ids[starts[i] : ends[i]]] = False
    return found


def set_links(docs: DataFrame, sets: DataFrame, percent: int, words: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between the keys of different sets, enough to connect each group.

    Few documents belong to a family; only their sets are built again from the
    texts, which takes less room than keeping the sets of all.
    """
    parts = 8 + sets.count() // 4000
    tokens = stored(front_tokens(sets, percent, parts), "front-tokens")
    met = stored(meetings(tokens, sets, percent, parts), "meetings")
    families = connected_components(met, "key", "other").select(
        F.col("vertex").alias("key"), F.col("component").alias("family"))
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / FAMILY).alias("blocks"))
    # One document stands for all with an equal set.
    one = sets.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    members = stored(families.join(blocks, "family").join(one, "key"), "families")

    dealt = docs.select("doc_id", "text").join(small(members), "doc_id").select("text", "key", "family", _block_pairs("blocks").alias("pairs"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            right = [_key(s) == key for s, key in zip(sets, batch["key"], strict=True)]
            yield batch.drop(columns="text").assign(tokens=[s.tobytes() for s in sets])[right]

    pair = "struct<i:long,j:long>"
    dealt = dealt.mapInPandas(build, f"key long, family long, pairs array<{pair}>, tokens binary").select(
        "key", "tokens", "family", F.explode("pairs").alias("pair"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key")
        found = links_within(group["key"].to_numpy(), [np.frombuffer(t, dtype="<u8") for t in group["tokens"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("family", "pair").applyInPandas(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, percent: int = 85, words: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id among the documents it is linked with.

    Documents link when their shingle sets share at least ``percent`` percent
    of their union. Null and empty texts have no shingles and link with
    nothing. Rows with one id count as one document where they are equal.
    """
    sets = stored(shingle_sets(docs, percent, words), "shingle-sets")
    linked = connected_components(stored(set_links(docs, sets, percent, words), "links"), "a", "b")
    ids = sets.select("doc_id", "n", "key")
    by_key = ids.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows"))
    roots = by_key.join(linked.withColumnRenamed("vertex", "key"), "key", "left").filter("rows > 1 OR component IS NOT NULL").select(
        "key", "least", F.coalesce("component", "key").alias("component"))
    roots = stored(roots, "copies")
    least = roots.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = stored(roots.join(least, "component").select("key", "component_id"), "groups")
    return ids.join(small(groups), "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 85, words: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of :func:`near_copy_groups`, that of the least ``doc_id``.

    Rows are told apart by a hash of all their columns, not by ``doc_id``,
    which may be null or repeated. Of equal rows one stays, whatever their text.
    """
    known = docs.withColumn("_row", F.xxhash64(*docs.columns))
    rows = stored(known.groupBy("_row").agg(F.min("doc_id").alias("_id"), F.count(F.lit(1)).alias("_times")), "rows")
    groups = near_copy_groups(known.select(F.col("_row").alias("doc_id"), "text"), percent, words)
    linked = stored(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_row"), "component_id").distinct(), "linked-rows")
    members = linked.unionByName(linked.select(F.col("component_id").alias("_row"), "component_id").distinct())
    members = stored(rows.join(small(members), "_row").select("_row", "component_id", F.struct(
        F.col("_id").isNull().alias("unnamed"), "_id", "_row").alias("_place")), "group-rows")
    first = members.groupBy("component_id").agg(F.min("_place").alias("_first"))
    copies = stored(members.join(small(first), "component_id").filter("_place <> _first").select("_row"), "dropped-copies")
    repeated = stored(rows.filter("_times > 1").select("_row"), "repeated-rows")
    once = known.join(small(copies.union(repeated)), "_row", "left_anti")
    again = known.join(small(repeated.join(small(copies), "_row", "left_anti")), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(again).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_table(spark, folder, "documents"))
