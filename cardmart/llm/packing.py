"""Packing of tokenised examples into training sequences.

Examples are placed under three limits at once: the tokens of a sequence, its
number of segments and its loss-bearing tokens. The open sequence takes, of
all waiting examples that fit, the one whose sizes have the largest dot
product with the room that is left. When none fits, a piece of a waiting
example fills the gap, and the rest of it goes on waiting.

Sequences are filled within a partition, a bounded block of examples at a
time, so packing moves no data between executors; each block leaves at most
its last sequences part-filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cardmart.llm.byte_pieces import PATTERN, Vocabulary
from cardmart.llm.storage import read_table


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most, and the gap that isn't worth a cut."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024
    spare_tokens: int = 4


class Waiting:
    """Examples that wait for a place, grouped by tokens and loss-bearing tokens left."""

    def __init__(self):
        self.rows: dict[tuple[int, int], int] = {}
        self.examples: list[list[tuple[int, int]]] = []
        self.sizes = np.zeros((2, 64))
        self.count = np.zeros(64, dtype=np.int64)

    def add(self, example: int, start: int, tokens: int, loss: int) -> None:
        row = self.rows.setdefault((tokens, loss), len(self.examples))
        if row == len(self.examples):
            self.examples.append([])
            if row == len(self.count):
                self.sizes = np.concatenate([self.sizes, 0 * self.sizes], axis=1)
                self.count = np.concatenate([self.count, 0 * self.count])
            self.sizes[:, row] = tokens, loss
        self.examples[row].append((example, start))
        self.count[row] += 1

    def take(self, row: int) -> tuple[int, int, int, int]:
        self.count[row] -= 1
        tokens, loss = map(int, self.sizes[:, row])
        return *self.examples[row].pop(), tokens, loss

    def best(self, room: np.ndarray, limits: np.ndarray) -> int | None:
        """The row of largest dot product with the room among those that fit."""
        tokens, loss = self.sizes
        value = np.where((self.count > 0) & (tokens <= room[0]) & (loss <= room[1]), (room / limits**2) @ self.sizes, -1.0)
        row = int(value.argmax())
        return row if value[row] >= 0 else None

    def largest(self) -> int | None:
        row = int(np.where(self.count > 0, self.sizes[0], -1).argmax())
        return row if self.count[row] else None


def pack(tokens: list[int], loss: list[int], limits: Limits) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(example, start, length, sequence, offset)`` that cover every token of every example once.

    ``loss`` counts the loss-bearing tokens, which end an example. An example
    without tokens has no piece. An example over the limits fills sequences of
    its own until the rest of it fits into one.
    """
    waiting, most, sequence = Waiting(), np.array([limits.tokens, limits.loss_tokens]), 0
    for i, (size, bearing) in enumerate(zip(tokens, loss, strict=True)):
        start, bearing = 0, min(size, bearing)
        while size > limits.tokens or bearing > limits.loss_tokens:
            length = min(size, limits.tokens, size - bearing + limits.loss_tokens)
            yield i, start, length, sequence, 0
            start, size, sequence = start + length, size - length, sequence + 1
            bearing = min(bearing, size)
        if size > 0:
            waiting.add(i, start, size, bearing)
    while waiting.count.any():
        room, segments = most.copy(), 0
        while segments < limits.segments:
            row = waiting.best(room, most)
            if row is None:
                row = waiting.largest()
                if row is None or room[0] <= limits.spare_tokens:
                    break
                example, start, size, bearing = waiting.take(row)
                # Tokens before the loss-bearing ones are free of that limit.
                length = int(min(size, room[0], size - bearing + room[1]))
                if length <= 0:
                    waiting.add(example, start, size, bearing)
                    break
                left = size - length
                if left:
                    waiting.add(example, start + length, left, min(bearing, left))
                size, bearing = length, bearing - min(bearing, left)
            else:
                example, start, size, bearing = waiting.take(row)
            yield example, start, size, sequence, limits.tokens - int(room[0])
            room -= size, bearing
            segments += 1
        sequence += 1


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[tiktoken.Encoding, str | None]:
    """The vocabulary of a tokenizer's JSON file in a faster library, and its special token's string."""
    vocabulary = Vocabulary(path)
    special = {vocabulary.special: vocabulary.ids.get(vocabulary.special, len(vocabulary.ids))} if vocabulary.special else {}
    ranks = vocabulary.byte_strings()
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), vocabulary.special


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of a text, 4 bytes each; null text has none."""
    encoding, special = encoder(path)
    if not text:
        return np.zeros(0, dtype="<u4")
    ids = encoding.encode(text, allowed_special="all") if special and special in text else encoding.encode_ordinary(text)
    return np.array(ids, dtype="<u4")


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def packed(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 0, block: int = 4096) -> DataFrame:
    """The pieces of all texts of ``docs``, each text followed by ``end_id``, with their places in the sequences.

    ``vocabulary`` is the path of a tokenizer's JSON file on every executor.
    All tokens bear loss. Null and empty texts hold only ``end_id``; repeated
    rows are packed as often as they occur. ``block`` examples are placed
    together. A sequence's id holds its partition in the upper bits.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 36
        doc_ids, ids = [], []

        def emptied() -> pd.DataFrame:
            nonlocal sequence
            sizes = [len(x) for x in ids]
            rows = [
                (doc_ids[i], start, length, zlib.crc32(ids[i][start : start + length].tobytes()), sizes[i], sequence + s, offset)
                for i, start, length, s, offset in pack(sizes, sizes, limits)
            ]
            sequence = rows[-1][5] + 1
            doc_ids.clear()
            ids.clear()
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(np.append(token_ids(text, vocabulary), np.uint32(end_id)).astype("<u4"))
                if len(ids) == block:
                    yield emptied()
        if ids:
            yield emptied()

    return docs.select("doc_id", "text").mapInPandas(place, PIECES)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as sequences of 1024 tokens; ``tokenizers`` is the vocabularies' folder, by default ``TOKENIZER_DIR``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return packed(read_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json")
