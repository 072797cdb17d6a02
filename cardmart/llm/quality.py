"""Document quality by weak supervision.

Simple rules vote "good" or "bad" on a document, or abstain. None of them is
reliable alone, and demanding that all pass throws away good text. Instead the
accuracy of every rule is estimated from how the rules agree with each other
over the whole corpus (expectation-maximisation with the true quality as the
hidden variable), and a document is kept when its posterior probability of
being good reaches ``min_posterior``.

The text is read once: its measurements are stored, the votes are summed up
into one row per vote pattern, and the estimation runs over that small table.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.storage import WORD_BREAKS, read_table, stored

WORD_BREAK_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Letters with at most one mark on either side, between word breaks.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{P}]?[\p{L}]++[\p{P}]?(?![^\x20\x09-\x0D])"
GOOD, BAD = 1, 0


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column) -> Column:
    """Bad wins over good; neither is an abstention (null)."""
    return F.when(bad, BAD).when(good, GOOD)


def rules() -> dict[str, Column]:
    """The votes by rule, as expressions over the measurements of :func:`measured`."""
    word_length = _ratio("word_chars", "n_words")
    symbols = _ratio("n_symbols", "n_words")
    lines = _ratio("n_dup_lines", "n_lines")
    repeats = _ratio("n_repeat_words", "n_words")
    capitals = _ratio("n_capitals", "word_chars")
    plain = _ratio("n_plain_words", "n_words")
    return {
        "word_length": _vote((word_length < 2) | (word_length > 14), word_length.between(3, 11)),
        "symbols": _vote(symbols > 0.3, symbols < 0.05),
        "plain_words": _vote(plain < 0.6, plain > 0.9),
        "capitals": _vote(capitals > 0.4, capitals < 0.15),
        "repeated_words": _vote(repeats > 0.4, repeats < 0.1),
        "repeated_lines": _vote(lines > 0.3, (lines == 0) & (F.col("n_lines") > 3)),
    }


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) as a struct ``doc`` with one column for each measurement of its text.

    Null text measures as empty text. ``n_repeat_words`` counts the words that
    lie in a three-word window occurring at least twice in the text. Windows
    are compared by a hash that shares 64 bits with the window's position, so
    a text of a thousand words compares 54 bits of each window.
    """
    def get(array: str, index: Column) -> Column:
        return F.get(F.col(array), index)

    def length_without(chars: str) -> Column:
        return F.length(F.translate(F.col("_text"), chars, ""))

    out = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    trimmed = F.btrim(F.col("_text"), F.lit(WORD_BREAKS))
    out = out.select("*", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_BREAK_PATTERN)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WORD_BREAKS)) != "").alias("_lines"))
    out = out.select(
        "doc",
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        length_without(WORD_BREAKS).cast("long").alias("word_chars"),
        (F.length("_text") - length_without(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("_text", F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.length(F.bin(F.size("_words"))).alias("_bits"),
    )
    # Each window as one number: its hash above, its position in the low bits.
    window = F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")),
        lambda i: F.call_function(
            "shiftleft", F.xxhash64(get("_words", i), get("_words", i + 1), get("_words", i + 2)), F.col("_bits")
        ).bitwiseOR(i.cast("long")),
    )).otherwise(F.array().cast("array<bigint>"))
    measurements = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_plain_words", "n_capitals"]
    out = out.select("doc", *measurements, "_bits", F.sort_array(window).alias("_windows"))

    def text_of(key: Column) -> Column:
        return F.call_function("shiftright", key, F.col("_bits"))

    # Sorted, equal windows are neighbours; their positions sort back into text order.
    places = F.sort_array(F.transform(
        F.filter("_windows", lambda x, i: F.coalesce(text_of(x) == text_of(get("_windows", i - 1)), F.lit(False))
                 | F.coalesce(text_of(x) == text_of(get("_windows", i + 1)), F.lit(False))),
        lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1),
    ))
    out = out.select("doc", *measurements, places.alias("_places"))
    covered = F.aggregate(
        F.transform("_places", lambda x, i: F.least(F.lit(3), F.coalesce(get("_places", i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return out.select("doc", *measurements, covered.alias("n_repeat_words"))


def rule_weights(votes: DataFrame, names: list[str], rounds: int = 12) -> tuple[float, dict[str, tuple[float, float]]]:
    """Prior log-odds of good, and for each rule what its good and its bad vote add to them.

    ``votes`` has one row per vote pattern with its number of documents ``n``.
    A rule knows one kind of bad text, so it is let miss most bad documents; it
    must only vote bad more often on bad ones than on good ones. Pseudo-counts
    give finite weights to rules that never disagree and to an empty corpus.
    """
    prior, right_good, right_bad = 0.8, dict.fromkeys(names, 0.99), dict.fromkeys(names, 0.25)
    for _ in range(rounds):
        odds, weights = _log_odds(prior, right_good, right_bad)
        good = F.col("n") * posterior(odds, weights)
        bad = F.col("n") - good
        sums = [F.sum(good).alias("good"), F.sum("n").alias("n")]
        for r in names:
            sums += [
                F.sum(F.when(F.col(r) == GOOD, good)).alias(f"gg_{r}"), F.sum(F.when(F.col(r).isNotNull(), good)).alias(f"g_{r}"),
                F.sum(F.when(F.col(r) == BAD, bad)).alias(f"bb_{r}"), F.sum(F.when(F.col(r).isNotNull(), bad)).alias(f"b_{r}"),
            ]
        s = {k: float(v or 0) for k, v in votes.agg(*sums).first().asDict().items()}
        before = prior
        prior = (s["good"] + 8) / (s["n"] + 10)
        right_good = {r: (s[f"gg_{r}"] + 9.9) / (s[f"g_{r}"] + 10) for r in names}
        right_bad = {r: max(1.02 - right_good[r], (s[f"bb_{r}"] + 2.5) / (s[f"b_{r}"] + 10)) for r in names}
        if abs(prior - before) < 1e-5:
            break
    return _log_odds(prior, right_good, right_bad)


def _log_odds(prior, right_good, right_bad):
    def cap(p: float) -> float:
        return min(max(p, 1e-3), 1 - 1e-3)

    return math.log(cap(prior) / (1 - cap(prior))), {
        r: (math.log(cap(right_good[r]) / (1 - cap(right_bad[r]))), math.log((1 - cap(right_good[r])) / cap(right_bad[r])))
        for r in right_good
    }


def posterior(odds: float, weights: dict[str, tuple[float, float]]) -> Column:
    """Probability of a good document, from the columns that hold the votes."""
    terms = [F.when(F.col(r) == GOOD, good).when(F.col(r) == BAD, bad).otherwise(0.0) for r, (good, bad) in weights.items()]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(odds))))


def judged(docs: DataFrame, text: str = "text", min_posterior: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) as the struct ``doc``, with measurements, votes, ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts of which more
    than half the words are repeated; these are never kept, so null and empty
    texts are not. Repeated rows are judged alike, one result row for each.
    """
    votes = rules()
    table = stored(measured(docs, text, keep).withColumns(votes), "quality-measurements")
    patterns = stored(table.groupBy(*votes).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "quality-votes")
    odds, weights = rule_weights(patterns, list(votes))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return table.withColumns({"quality": posterior(odds, weights), "base_failed": base_failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_posterior)
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with their own columns."""
    return judged(docs, text).filter("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, posterior quality and verdict for every document."""
    return judged(read_table(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality",
    )
