"""Per-word work done once per distinct word, for functions that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word is a run of anything but the ASCII blanks; this is the pattern in a SQL string.
WORD_SQL = r"[^\\x20\\x09-\\x0D]+"


def split_words(text: str | None) -> list[str]:
    """The words of a text; none for null."""
    text = text or ""
    for blank in "\t\n\x0b\x0c\r":
        if blank in text:
            text = text.replace(blank, " ")
    return list(filter(None, text.split(" ")))


class WordCodes(dict):
    """Consecutive codes for distinct words, given on first sight; ``fresh`` lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.fresh.append(word)
        return code

    def encode(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class WordTable:
    """One row of numbers per distinct word, computed when a word is first met.

    ``describe`` turns a list of new words into an array with one row each. Natural text
    repeats its words, so looking rows up costs far less than computing them per occurrence.
    The table starts afresh once it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = 1_000_000) -> None:
        self.describe, self.limit = describe, limit
        self.codes, self.rows = WordCodes(), None

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.codes) > self.limit:
            self.codes, self.rows = WordCodes(), None
        codes = self.codes.encode(words)
        if self.codes.fresh or self.rows is None:
            new = self.describe(self.codes.fresh)
            done, total = len(self.codes) - len(new), len(self.codes)
            if self.rows is None or total > len(self.rows):
                grown = np.empty((max(1024, 2 * total), *new.shape[1:]), new.dtype)
                if done:
                    grown[:done] = self.rows[:done]
                self.rows = grown
            self.rows[done:total] = new
            self.codes.fresh = []
        return self.rows[codes]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sized_batches(batches: Iterator[pa.RecordBatch], column: int, rows: int = 1024, size: int = 4_000_000
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` that hold at most ``size`` bytes of the text
    ``column`` besides their longest text."""
    for batch in small_batches(batches, rows):
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // size
        cuts = (np.flatnonzero(part[1:] != part[:-1]) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, given the words' hashes, in text order.

    A text shorter than ``width`` is one run; an empty text has none.
    """
    width = min(width, len(hashes))
    if not width:
        return np.empty(0, np.uint64)
    n = len(hashes) - width + 1
    mixed = hashes[:n].copy()
    for i in range(1, width):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[i : n + i]
    return scramble(mixed)


def scramble(x: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit values, so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x
