"""The pieces that a byte-level BPE vocabulary splits a text into before merging, and the vocabulary itself."""

from __future__ import annotations

import json

import regex

#: Contractions, words, numbers, other marks and white space, each with the space before it.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
pieces = regex.compile(PATTERN).findall


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary's files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    shown = {b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    hidden = [b for b in range(256) if b not in shown]
    return shown | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file.

    ``symbols`` has the id of each byte, ``merges`` maps a pair of ids to its
    rank and the id it merges into, ``special`` is the special token's string.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.ids = described["model"]["vocab"]
        characters = byte_characters()
        self.symbols = [self.ids[characters[b]] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        special = described.get("added_tokens") or []
        self.special = special[0]["content"] if special else None

    def byte_strings(self) -> dict[bytes, int]:
        """Bytes of every ordinary token -> its id."""
        byte_of = {c: b for b, c in byte_characters().items()}
        return {bytes(byte_of[c] for c in token): i for token, i in self.ids.items() if token != self.special}
