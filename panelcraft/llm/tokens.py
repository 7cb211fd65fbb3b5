"""Token ids of whole texts from a ``tokenizers`` file."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

from panelcraft.llm.words import WordCodes

#: Closes every document in token streams.
END_ID = 1
#: Distinct words whose ids a task remembers; a million take about 0.3 GB.
KNOWN_WORDS = 1_000_000
#: Keeps words apart that are encoded as one text.
SEPARATOR = "|"


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Ids of a text, encoding each distinct word once.

    For tokenizers whose pieces never span white space and that drop it (lower-casing BPE with
    word ends, for one), the ids of a text are those of its words in a row. The words come
    from cutting at spaces and line feeds only; any other white space stays inside a word and
    is left to the tokenizer. Texts hold ever new words, many of them once: when ``limit`` words are
    known, only those that several texts used since the last time are kept.
    """

    def __init__(self, path: str, limit: int = KNOWN_WORDS) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        # lower-case words of a to z are left as they are by all steps before the model
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        found = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = found[0] if len(found) == 1 else None
        self._start_over()

    def _start_over(self) -> None:
        self.codes, self.pieces = WordCodes(), array("I", [0])
        self.start, self.length, self.used = np.zeros(1024, np.int64), np.zeros(1024, np.int32), np.zeros(1024, np.int32)

    def _forget(self) -> None:
        """Keep the words used in several texts, if they are few enough to leave room for new ones."""
        kept = np.flatnonzero(self.used[: len(self.codes)] > 1)
        words = list(self.codes)
        start, length, pieces = self.start[kept], self.length[kept], np.frombuffer(self.pieces, np.uint32)
        self._start_over()
        if len(kept) <= self.limit // 2:
            self.codes.encode([words[i] for i in kept])
            self.codes.fresh = []
            self._store(np.arange(len(kept)), length, pieces[spread(start, length)])

    def _store(self, codes: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ids of the words with these codes, which follow each other in ``ids``."""
        total = len(self.codes)
        if total > len(self.start):
            self.start, self.length, self.used = (np.concatenate([x, np.zeros(total, x.dtype)]) for x in (self.start, self.length, self.used))
        self.start[codes] = len(self.pieces) + np.cumsum(length) - length
        self.length[codes] = length
        self.pieces.frombytes(ids.astype(np.uint32).tobytes())

    def _encode(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all.

        One text of all words, kept apart by a mark that has an id of its own, is encoded much faster
        than a list of words. Words that hold the mark are encoded by themselves.
        """
        if self.separator is not None and not any(SEPARATOR in word for word in words):
            text = tokenizer.encode_batch_fast([f" {SEPARATOR} ".join([*words, ""])], add_special_tokens=False)[0]
            ids = np.array(text.ids, np.uint32)
            ends = np.flatnonzero(ids == self.separator)
            if len(ends) == len(words):
                return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)
        found = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([*map(len, found)], np.int64), np.array([i for ids in found for i in ids], np.uint32)

    def _learn(self) -> None:
        """Find the ids of the new words.

        Capitals and a closing stop or comma make many words of one stem. This kind of tokenizer
        lower-cases and takes a mark after a letter as a piece of its own, so only stems are
        encoded; they are words of the table too. Some capitals end in an accent once they are
        lower-case, which would join the mark: they do not count as letters here.
        """
        fresh, codes = self.codes.fresh, self.codes
        first, letters, plain, derived = len(codes) - len(fresh), [], [], []
        for at, word in enumerate(fresh):  # stems that are new join the end of the list
            if word.islower() and word.isalpha() and word.isascii():
                letters.append(at)
                continue
            marked = len(word) > 1 and word[-1] in ".," and word[-2].lower()[-1].isalpha()
            stem = word[:-1] if marked else word
            ascii = stem.isascii()
            stem = stem.lower() if ascii else stem
            if stem == word:
                plain.append(at)
            else:
                derived.append((at, codes[stem] - first, codes[word[-1]] - first if marked else None))
        for tokenizer, some in ((self.letters, letters), (self.tokenizer, plain)):
            self._store(first + np.array(some, np.int64), *self._encode(tokenizer, [fresh[i] for i in some]))
        for at, stem, mark in derived:
            start, size = int(self.start[first + stem]), int(self.length[first + stem])
            if mark is not None:
                own = int(self.start[first + mark])
                both = self.pieces[start : start + size] + self.pieces[own : own + int(self.length[first + mark])]
                start, size = len(self.pieces), len(both)
                self.pieces.extend(both)
            self.start[first + at], self.length[first + at] = start, size
        codes.fresh = []

    def ids(self, texts: Sequence[str | None], end_id: int | None = END_ID) -> Iterator[np.ndarray]:
        """The ids of each text (null: empty) as 32-bit integers, then ``end_id`` unless None.

        The new words of all ``texts`` are learnt together, which is faster than text by text.
        """
        if len(self.codes) > self.limit:
            self._forget()
        coded = [self.codes.encode((text or "").replace("\n", " ").split(" ")) for text in texts]
        if self.codes.fresh:
            self._learn()
        pieces = np.frombuffer(self.pieces, np.uint32)
        for codes in coded:
            self.used[codes] += 1
            places = spread(self.start[codes], self.length[codes])
            out = np.empty(len(places) + (end_id is not None), np.uint32)
            out[: len(places)] = pieces[places]
            if end_id is not None:
                out[-1] = end_id
            yield out


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the ranges given by their starts and lengths, one range after the other."""
    ends = np.cumsum(length, dtype=np.int64)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str, known_words: int = KNOWN_WORDS) -> WordTokenizer:
    """The tokenizer of a file, kept between the tasks of one Python worker with its seen words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path, known_words)
