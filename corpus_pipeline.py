"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and
the folder of the source tables. All but the last return documents with their
own columns. :func:`run` stores every stage's result, so a failure repeats one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm import language, mixing, near_copies, packing, quality
from cardmart.llm.storage import let_workers_import, read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality."""
    return quality.keep_good(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus' labels teach."""
    let_workers_import(spark)
    return language.keep_known(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their five-word shingles."""
    let_workers_import(spark)
    return near_copies.keep_one_of_each(docs, percent=80, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    let_workers_import(spark)
    return packing.packed(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
