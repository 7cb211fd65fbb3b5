"""Pack documents into training sequences of a fixed capacity with few gaps.

Texts are tokenized where they are read; only one small row per piece is shuffled. Each task
packs its share of the pieces by bounded-space best fit, so memory and time follow the number
of pieces per task, and no task depends on another.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tokens import END_ID, KNOWN_WORDS, default_tokenizer, word_tokenizer
from panelcraft.llm.words import sized_batches
from panelcraft.sources.tables import read_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = END_ID,
                 known_words: int = KNOWN_WORDS) -> DataFrame:
    """Cut each document's ids (with the end id) into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; just the last piece may be shorter.
    A null or empty text is one piece that holds the end id. Repeated rows stay apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file, known_words)
        for batch in sized_batches(batches, 1, 256):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.ids(batch.column(1).to_pylist(), end_id)):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.astype("<u4"))))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class OpenBins:
    """Best fit over at most ``limit`` open bins, kept by free space in the bits of one integer.

    Bit f is set while some open bin has f places free, so the tightest bin that holds an item
    is the lowest set bit at or above its length. When too many bins are open, the fullest (the
    lowest set bit) closes.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.free, self.count, self.made = 0, 0, 0
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.free &= ~(1 << space)
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes an item of ``length`` and the item's offset in it."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        if space > length:
            self.bins[space - length].append(number)
            self.free |= 1 << (space - length)
            self.count += 1
            if self.count > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - space


def pack_pieces(pieces: DataFrame, tasks: int, capacity: int = 4096, open_bins: int = 256) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt to ``tasks`` tasks at random by a hash of their content and arrive in the order
    of their documents, so a task never holds more than ``open_bins`` unfinished sequences and
    delivers the others in that order.
    Sequences fill from 0 without gaps; ids are unique over all tasks. Every length must lie
    between 1 and ``capacity``.
    """

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 36
        bins = OpenBins(capacity, open_bins)
        for frame in frames:
            placed = np.array([bins.place(n) for n in frame["length"].tolist()], np.int64).reshape(-1, 2)
            yield frame.assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    ordered = dealt.sortWithinPartitions("doc_id", "piece", "ids_crc32")
    return ordered.mapInPandas(fill, pieces.schema.simpleString()[7:-1] + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096,
                   open_bins: int = 256, docs_per_task: int = 20_000, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text; other columns are ignored).

    ``known_words`` bounds the memory of a task's tokenizer; fewer words take more time.
    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. An empty
    table gives no rows.
    """
    tasks = max(1, math.ceil(docs.count() / docs_per_task))
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer(), capacity, known_words=known_words)
    return pack_pieces(pieces, tasks, capacity, open_bins)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
