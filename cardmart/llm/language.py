"""Language identification with string kernels.

Two texts are alike to the degree that they hold the same letter n-grams of
one to three letters (presence, not counts; each length weighs the same). A
text is compared with a few landmark texts only. The Nyström method turns
these similarities into features, and kernel ridge regression learns one
language against the rest for each language. Whole batches of texts are scored
with a few matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, small, stored

#: Slots that the n-grams of each length are hashed into.
SLOTS = (1 << 10, 1 << 12, 1 << 13)
STARTS = (0, SLOTS[0], SLOTS[0] + SLOTS[1])
WIDTH = sum(SLOTS)
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """By code point: itself for a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def grams(text: str) -> np.ndarray:
    """Slots of the n-grams in a text, in lower case, a run of other characters being one word break; empty without letters."""
    codes = letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")]
    if not codes.any():
        return np.zeros(0, dtype=np.int64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]
    codes = np.concatenate([[0], codes]).astype(np.uint32)
    present = np.zeros(WIDTH, dtype=bool)
    hashed = np.zeros(len(codes), dtype=np.uint32)
    for n, (slots, start) in enumerate(zip(SLOTS, STARTS, strict=True)):
        hashed = hashed[: len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:] + np.uint32(1)
        mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        present[start + (mixed >> np.uint32(8)) % np.uint32(slots)] = True
    return np.flatnonzero(present)


def presence(slots: list[np.ndarray]) -> np.ndarray:
    """One row for each text, scaled so that products of rows are blended kernel values from 0 to 1."""
    rows = np.zeros((len(slots), WIDTH), dtype=np.float32)
    for row, found in zip(rows, slots, strict=True):
        row[found] = 1
    for size, start in zip(SLOTS, STARTS, strict=True):
        part = rows[:, start : start + size]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(SLOTS))
    return rows


def likeness(slots: np.ndarray, shares: np.ndarray) -> float:
    """The mean share of landmarks that hold a text's runs of three letters; depends little on the text's length."""
    held = shares[slots[slots >= STARTS[2]] - STARTS[2]]
    return float(held.mean()) if len(held) else 0.0


def usual_likeness(texts: list[np.ndarray], landmarks: int, slack: float = 0.75, least: int = 16) -> tuple[np.ndarray, float | None]:
    """A language's shares by slot, and the likeness below which a text is not in it.

    The first ``landmarks`` of the language's labelled ``texts``, but ``least``
    at least, give the shares and are compared without themselves. The limit
    lies at ``slack`` times what 19 in 20 labelled texts reach, so some wrong
    labels don't move it. A single text gives none.
    """
    marks = texts[: max(landmarks, least)]
    shares = (presence(marks)[:, STARTS[2] :] > 0).mean(axis=0)
    found = np.array([likeness(t, shares) for t in texts])
    if len(marks) == 1:
        return shares, None
    found[: len(marks)] = (found[: len(marks)] * len(marks) - 1) / (len(marks) - 1)
    return shares, slack * float(np.quantile(found, 0.05))


@dataclass
class Model:
    """Landmark texts as n-gram slots; ``weights`` turn similarities to them into one value per language."""

    languages: list[str]
    landmarks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    #: By language and slot of three letters, the share of the language's landmarks that hold it.
    shares: np.ndarray
    #: By language, the likeness that a text written in it reaches.
    least: np.ndarray

    def knows(self, texts: list[str | None]) -> np.ndarray:
        """Whether each text is as like its predicted language as texts labelled with that language are."""
        names, _ = self.predict(texts)
        at = {name: i for i, name in enumerate(self.languages)}
        return np.array([
            name in at and likeness(grams(text or ""), self.shares[at[name]]) >= self.least[at[name]]
            for name, text in zip(names, texts, strict=True)], dtype=bool)

    def predict(self, texts: list[str | None], batch: int = 256) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: ``und`` and 0 for a text that is null or has no letter."""
        names, scores = [], []
        weights = presence(self.landmarks).T @ self.weights.astype(np.float32) if self.languages else None
        for at in range(0, len(texts), batch):
            slots = [grams(t or "") for t in texts[at : at + batch]]
            known = np.array([len(s) > 0 for s in slots]) & bool(self.languages)
            if not self.languages:
                names += [UNKNOWN] * len(slots)
                scores.append(np.zeros(len(slots)))
                continue
            values = presence(slots) @ weights + self.bias
            best = values.argmax(axis=1)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def fit(texts: list[np.ndarray], languages: list[str], landmarks: int = 128, ridge: float = 1e-2) -> Model:
    """A model from the n-gram slots of labelled texts; the first texts of each language are the landmarks."""
    known = sorted(set(languages))
    if not known:
        return Model([], [], np.zeros((0, 0)), np.zeros(0), np.zeros((0, SLOTS[2])), np.zeros(0))
    share, labels = -(-landmarks // len(known)), np.array(languages)
    chosen = [int(i) for name in known for i in np.flatnonzero(labels == name)[:share]]
    rows = presence(texts)
    marks = rows[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values.max()
    to_features = vectors[:, solid] / np.sqrt(values[solid])
    features = (rows @ marks.T).astype(np.float64) @ to_features
    wanted = np.where(labels[:, None] == np.array(known), 1.0, -1.0)
    centre, bias = features.mean(axis=0), wanted.mean(axis=0)
    centred = features - centre
    solved = np.linalg.solve(centred.T @ centred + ridge * len(texts) * np.eye(centred.shape[1]), centred.T @ (wanted - bias))
    usual = [usual_likeness([texts[i] for i in np.flatnonzero(labels == name)], share) for name in known]
    # A language with a single text takes the most lenient limit of the others.
    lenient = min((least for _, least in usual if least is not None), default=0.0)
    return Model(
        known, [texts[i] for i in chosen], to_features @ solved, bias - centre @ solved,
        np.array([shares for shares, _ in usual]), np.array([lenient if least is None else least for _, least in usual]))


def train(docs: DataFrame, per_language: int = 300, in_all: int = 4000) -> Model:
    """A model from ``docs`` (``doc_id``, ``text``, ``lang``), of which ``per_language`` rows of each language are drawn by a hash of their id.

    With many languages each has fewer rows, so that they are ``in_all`` at most
    (or one for each language). Rows without language or letters teach nothing. Only the n-grams of the
    drawn texts reach the driver, at most some 25 KB for each. The hash first
    thins a language out to some four times the rows wanted, so the exact draw
    is as small a task for a frequent language as for a rare one.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    known = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows")), "languages")
    per_language = max(1, min(per_language, in_all // max(1, known.count())))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    some = labelled.join(small(known), "lang").filter(place * F.col("_rows") <= 4 * per_language + 100)
    drawn = Window.partitionBy("lang").orderBy(place, "doc_id", "text")
    sample = some.select("lang", "text", F.row_number().over(drawn).alias("_drawn")).filter(F.col("_drawn") <= per_language)

    @F.pandas_udf("array<int>")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([grams(t).astype(np.int32) for t in texts])

    rows = sorted(sample.select("lang", "_drawn", slots("text").alias("slots")).collect(), key=lambda r: (r["lang"], r["_drawn"]))
    rows = [r for r in rows if r["slots"]]
    return fit([np.array(r["slots"], dtype=np.int64) for r in rows], [r["lang"] for r in rows])


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``doc``, with ``lang_pred`` and ``score`` of its text."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": np.asarray(scores, dtype=np.float64)})

    return docs.select(F.struct("*").alias("doc"), predicted(F.col(text)).alias("_p")).select("doc", "_p.lang_pred", "_p.score")


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_known(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` written in one of the languages that their own labels teach.

    The prediction's score can't tell, as some language always scores best.
    Without any label nothing is known of the languages, and all rows stay.
    """
    model = train(docs.filter(~held_out()))
    if not model.languages:
        return docs

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series(model.knows(texts.tolist()))

    return docs.filter(known("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out()))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score")
