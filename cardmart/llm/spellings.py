"""Spelling variants of words, found by their letters.

Two words are near when one inserted, deleted or replaced letter turns one
into the other. Their letters, taken as a set in which repeated letters count
singly, then differ in two places at most. PartEnum uses this: the alphabet is
dealt into a few parts more than two, so near words have equal letters in all
parts but two. Every choice of the other parts gives a word one signature,
and near words share at least one.

As a letter changes in one half of a word, the other half stays. Each signature
therefore also holds the first or the last half, which keeps words made of
common syllables apart. Words with a common signature are joined, and compared
letter by letter within the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.storage import let_workers_import, stored

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of the alphabet, and how many of them may differ between near words.
PARTS, DIFFER = 3, 2


def letter_runs(text: Column, shortest: int = 7) -> Column:
    """The runs of at least ``shortest`` letters of a text, as they stand; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0)), F.array().cast("array<string>"))


def in_lower_case(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.char_length(word) == F.octet_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _half(codes: np.ndarray, ends: np.ndarray, sizes: np.ndarray, taken: np.ndarray, last: bool) -> np.ndarray:
    """A hash of the first or last ``taken`` letters of each word."""
    found = taken.astype(np.uint64)
    for i in range(int(taken.max(initial=0))):
        at = np.clip(ends - 1 - i if last else ends - sizes + i, 0, len(codes) - 1)
        found = np.where(i < taken, _mixed(found ^ codes[at], i), found)
    return found


def signatures(words: list[str]) -> np.ndarray:
    """The signatures of each word in a row: half of them as the longer of two near words or one as long, half as the shorter."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    ends, word = np.cumsum(sizes), np.repeat(np.arange(len(words)), sizes)
    # Number a word's equal letters, so that each counts as a letter of its own.
    order = np.lexsort((codes, word))
    letters, owner, place = codes[order], word[order], np.arange(len(codes))
    begins = np.append(True, (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1]))[: len(codes)]
    single = letters * np.uint64(1 << 32) + (place - np.maximum.accumulate(np.where(begins, place, 0))).astype(np.uint64)
    part, value = _mixed(single, 7) % np.uint64(PARTS), _mixed(single, 0)
    sums = [np.add.reduceat(np.where(part == p, value, np.uint64(0)), ends - sizes) for p in range(PARTS)]
    found = []
    for longer in (sizes, sizes + 1):
        front = longer // 2
        halves = [_half(codes, ends, sizes, front, False), _half(codes, ends, sizes, longer - front, True)]
        for side, half in enumerate(halves):
            for n, equal in enumerate(combinations(range(PARTS), PARTS - DIFFER)):
                letters = sum((sums[p] for p in equal), np.zeros(len(words), dtype=np.uint64))
                found.append(_mixed(letters ^ _mixed(half ^ _mixed(longer.astype(np.uint64), 3), side), n))
    return np.stack(found, axis=1).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words, in both directions.

    ``words`` has distinct words of three letters or more, and ``n``.
    """
    let_workers_import(words.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = signatures(batch["word"].tolist())
                longer, shorter = np.split(found, 2, axis=1)
                yield batch.assign(longer=list(longer), shorter=list(shorter))

    signed = words.select("word", "n").mapInPandas(sign, "word string, n long, longer array<long>, shorter array<long>")
    longer = signed.select("word", "n", F.explode("longer").alias("signature"))
    others = longer.withColumn("is_shorter", F.lit(False)).unionByName(
        signed.select("word", "n", F.explode("shorter").alias("signature"), F.lit(True).alias("is_shorter")))
    others = others.withColumnsRenamed({"word": "near", "n": "near_n"})
    pairs = longer.join(others, "signature").filter(
        (F.col("is_shorter") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def spelling_variants(runs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of ``runs`` with the word it is most likely a misspelling of.

    ``runs`` has one ``word`` per occurrence. Words of at least ``shortest``
    letters that occur ``least`` times count. ``form`` is the most frequent
    near word, ties to the first in code-point order, if it is at least ``ratio`` times
    (2 or more) as frequent as the word; ``root`` is where forms of forms lead. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (its near words) and
    ``form_n``. A null word is left out; an empty table gives no rows.
    """
    words = stored(
        runs.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(best_n >= ratio * F.col("n"), best_n).alias("form_n"),
        F.when(best_n >= ratio * F.col("n"), F.col("best.near")).alias("form")), "word-forms")

    links = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
    most = words.agg(F.max("n")).first()[0] or least
    # Every form is ``ratio`` times as frequent as its word, which bounds the chain.
    for _ in range(int(math.log(most / least, ratio))):
        links = links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
