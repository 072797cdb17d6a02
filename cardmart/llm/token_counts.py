"""Token counts of texts under a byte-level BPE vocabulary.

A piece of text starts as one symbol per byte. The adjacent pair of lowest
merge rank is merged again and again until no pair can merge; its symbols form
a linked list and the pairs wait in a heap. The number of tokens is the number
of bytes minus the number of merges, so no token is ever written out.

No piece crosses a single space between two other characters except by
starting with it, so a text is counted word by word, and each Python worker
remembers the counts of the words and pieces it has seen.
"""

from __future__ import annotations

import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.byte_pieces import Vocabulary, pieces
from cardmart.llm.storage import read_table

#: Words, and as many pieces, that a worker remembers before it starts afresh: some 100 MB.
REMEMBERED = 500_000

#: Counted for a word that touches more white space, where the space isn't the start of a piece.
UNSURE = 1 << 40


class PieceCounts(dict):
    """Piece of text -> number of tokens, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = self.merged(piece.encode())
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, pieces(text)))

    def merged(self, data: bytes) -> int:
        merges, size = self.vocabulary.merges, len(data)
        symbols = [self.vocabulary.symbols[b] for b in data]
        heap = []
        for i in range(size - 1):
            merge = merges.get((symbols[i], symbols[i + 1]))
            if merge:
                heap.append((merge[0], i))
        if not heap:
            return size
        heapify(heap)
        after, before, left = list(range(1, size + 1)), list(range(-1, size)), size
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            # Stale when either symbol has changed or gone since the pair was pushed.
            merge = merges.get((symbols[i], symbols[j])) if j < size else None
            if not merge or merge[0] != rank:
                continue
            symbols[i], symbols[j] = merge[1], -1
            left -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                merge = merges.get((symbols[i], symbols[k]))
                if merge:
                    heappush(heap, (merge[0], i))
            h = before[i]
            if h >= 0:
                merge = merges.get((symbols[h], symbols[i]))
                if merge:
                    heappush(heap, (merge[0], h))
        return left


class WordCounts(dict):
    """Word -> number of tokens of the word with a space before it."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.pieces = PieceCounts(vocabulary)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        clear = word and not word[0].isspace() and not word[-1].isspace()
        count = self[word] = self.pieces.of(" " + word) if clear else UNSURE
        return count

    def of(self, text: str) -> int:
        first, *others = text.split(" ")
        if first and not first[-1].isspace():
            count = sum(map(self.__getitem__, others))
            if count < UNSURE:
                return count + self.pieces.of(first)
        return self.pieces.of(text)


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(Vocabulary(path))


def count_tokens(text: str | None, counts: WordCounts) -> int:
    """Tokens of one text; a special token's string counts as one token."""
    special = counts.pieces.vocabulary.special
    if not text:
        return 0
    if not special or special not in text:
        return counts.of(text)
    parts = text.split(special)
    return len(parts) - 1 + sum(counts.of(part) for part in parts)


def n_tokens(text: Column, vocabulary: str) -> Column:
    """Column of token counts; ``vocabulary`` is the path of a tokenizer's JSON file on every executor."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = word_counts(vocabulary)
        return pd.Series([count_tokens(t, counts) for t in texts], dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens and whether the tokens exceed ``limit``, one row for each row of ``docs``.

    Null text counts as empty: no bytes, no tokens.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col(text), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizers`` is the vocabularies' folder, by default ``TOKENIZER_DIR``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return with_token_counts(read_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json")
