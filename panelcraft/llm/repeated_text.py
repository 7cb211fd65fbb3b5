"""Remove passages of many bytes that already stood earlier in the corpus.

Suffixes are indexed by what they start with. An index of every byte's suffix would be many times
the size of the text, so texts are first compared at sampled suffixes: of all short strings inside
a window of 100 bytes, the one with the least hash is its anchor. Equal windows have equal anchors,
so a stretch between two anchors is either repeated as a whole, or new, or new with an anchor seen
elsewhere. Only windows of the last kind are then indexed byte by byte.

Suffixes are dealt to tasks by a hash of their start. A task takes them in batches and keeps a
family of sorted arrays: a new batch is scanned against every array for matches, then becomes one
itself, and arrays of like size are merged. So each suffix is moved only a logarithmic number of
times and a text repeated millions of times takes one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.words import scramble, small_batches
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table

#: Bytes of a passage that counts as repeated, and of the strings that anchors are chosen from.
PASSAGE, ANCHOR = 100, 48
#: Windows hashed at a time; their places must fit the low bits of a hash.
SECTION, PLACE_BITS = 1 << 18, 20
#: Rows of an array of suffixes: hash of the string, hash of its anchor, document (two rows), first
#: byte there, and how many windows start from that byte on. Sent with the types below.
CONTEXT, GRAM, DOC, COPY, START, WINDOWS = range(6)
SENT = [np.uint64, np.uint32, np.int64, np.int32, np.uint32, np.uint32]
SUFFIXES = "part int, settled boolean, count int, suffixes binary"
PACKED = pa.struct([("size", pa.int64()), ("packed", pa.binary())])
FOUND = "place bigint, copy int, start bigint, windows bigint, open boolean"

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
POWERS, INVERSES = (
    np.cumprod(np.array([1, *[x] * (SECTION + PASSAGE)], np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))


class StringHashes:
    """Hashes of any strings inside a short array of bytes, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * POWERS[: len(data)], out=self.sums[1:])

    def of_length(self, size: int) -> np.ndarray:
        return scramble((self.sums[size:] - self.sums[:-size]) * INVERSES[: len(self.sums) - size])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * INVERSES[start])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of windows with one anchor, as rows (context, gram, text number, 0, start, windows).

    ``data`` holds texts one after the other, cut at ``offsets``; no window crosses a cut.
    """
    for first in range(0, len(data) - PASSAGE + 1, SECTION):
        part = data[first : first + SECTION + PASSAGE - 1]
        hashes = StringHashes(part)
        anchors = hashes.of_length(ANCHOR) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
        anchors |= np.arange(len(anchors), dtype=np.uint64)
        least = least_in_windows(anchors, PASSAGE - ANCHOR + 1)
        opens = np.concatenate([[True], least[1:] != least[:-1]])
        for cut in (offsets[:-1], np.maximum(offsets[1:] - (PASSAGE - 1), offsets[:-1])):  # texts; windows that leave them
            inside = cut[np.searchsorted(cut, first) : np.searchsorted(cut, first + len(least))] - first
            opens[inside] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(least))
        text = np.searchsorted(offsets, first + start, "right") - 1
        whole = first + start + PASSAGE <= offsets[text + 1]
        start, end, text = start[whole], end[whole], text[whole]
        context = hashes.between(start, end + (PASSAGE - 1))
        yield np.stack([context.view(np.int64), scramble(least[start] >> np.uint64(PLACE_BITS)).view(np.int64), text, np.zeros_like(text),
                        first + start - offsets[text], end - start])


def every_suffix(data: np.ndarray, start: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
    """All windows of the given stretches of one text, as rows like those of sampled suffixes."""
    ends = np.cumsum(windows)
    places = np.unique(np.repeat(start - ends + windows, windows) + np.arange(ends[-1]))
    for first in range(0, len(data) - PASSAGE + 1, SECTION):
        inside = places[np.searchsorted(places, first) : np.searchsorted(places, first + SECTION)] - first
        if len(inside):
            hashes = StringHashes(data[first : first + SECTION + PASSAGE - 1])
            context = hashes.between(inside, inside + PASSAGE)
            gram = hashes.between(inside, inside + PASSAGE // 2)
            zero = np.zeros_like(inside)
            yield np.stack([context.view(np.int64), gram.view(np.int64), zero, zero, first + inside, zero + 1])


def same_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[DOC] == b[DOC]) & (a[COPY] == b[COPY]) & (a[START] == b[START])


def is_later(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    same_doc = (a[DOC] == b[DOC]) & (a[COPY] == b[COPY])
    return (a[DOC] > b[DOC]) | (a[DOC] == b[DOC]) & (a[COPY] > b[COPY]) | same_doc & (a[START] > b[START])


def first_places(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by context, each at its first place, and those at later places."""
    suffixes = suffixes[:, np.argsort(suffixes[CONTEXT])]
    same = suffixes[CONTEXT, 1:] == suffixes[CONTEXT, :-1]
    group = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if len(group):
        several = suffixes[:, group]
        suffixes[:, group] = several[:, np.lexsort([several[row] for row in (START, COPY, DOC, GRAM, CONTEXT)])]
        same &= suffixes[GRAM, 1:] == suffixes[GRAM, :-1]
    again = np.append(False, same)[: suffixes.shape[1]]
    moved = again.copy()
    moved[1:] &= ~same_place(suffixes[:, 1:], suffixes[:, :-1])
    return suffixes[:, ~again], suffixes[:, moved]


class IndexFamily:
    """Sorted arrays of suffixes, each string once at its first place; sizes at least double."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> list[np.ndarray]:
        """Take in a batch and return the suffixes, new or old, whose string has an earlier place."""
        batch, again = first_places(batch)
        found = [again]
        for level in self.levels:
            at = np.searchsorted(level[CONTEXT], batch[CONTEXT]) % level.shape[1]
            known = (level[CONTEXT, at] == batch[CONTEXT]) & (level[GRAM, at] == batch[GRAM])
            at, new = at[known], batch[:, known]
            old = level[:, at]
            later, before = is_later(new, old), is_later(old, new)
            found += [new[:, later], old[:, before]]
            level[:, at[before]] = new[:, before]
            batch = batch[:, ~known]
        if batch.shape[1]:
            self.levels.append(batch)
        while len(self.levels) > 1 and self.levels[-2].shape[1] < 2 * self.levels[-1].shape[1]:
            both = np.concatenate([self.levels.pop(), self.levels.pop()], axis=1)
            self.levels.append(both[:, np.argsort(both[CONTEXT], kind="stable")])
        return found

    def sharing_anchors(self) -> np.ndarray:
        """Suffixes whose anchor also belongs to another string."""
        if not self.levels:
            return np.empty((6, 0), np.int64)
        everything = np.concatenate(self.levels, axis=1)
        everything = everything[:, np.argsort(everything[GRAM])]
        same = everything[GRAM, 1:] == everything[GRAM, :-1]
        return everything[:, np.append(same, False) | np.append(False, same)]


def dealt(suffixes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows for the shuffle: strings go by their anchor; later copies within the batch are settled
    already and go anywhere, so a very common string is no task's burden. The task stands for half of
    the anchor's hash and only the other half is sent."""
    first, again = first_places(suffixes)
    rows: list[tuple[int, bool, int, bytes]] = []
    for settled, some, key in ((False, first, GRAM), (True, again, START)):
        part = (some[key] & 0xFFFFFFFF) % parts
        some = some[:, np.lexsort((some[START], some[DOC], part))]
        some[GRAM] = some[GRAM] >> 32 & 0xFFFFFFFF
        cuts = np.cumsum(np.bincount(part, minlength=parts))
        for number, (start, end) in enumerate(zip([0, *cuts], cuts)):
            if end > start:
                plain = b"".join(some[row, start:end].astype(kind).tobytes() for row, kind in enumerate(SENT))
                rows.append((number, settled, end - start, pa.compress(plain, "zstd", asbytes=True)))
    kinds = (pa.int32(), pa.bool_(), pa.int32(), pa.binary())
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "settled", "count", "suffixes"])


def received(count: int, sent: bytes) -> np.ndarray:
    sent = pa.decompress(sent, count * sum(np.dtype(kind).itemsize for kind in SENT), "zstd", asbytes=True)
    rows, at = [], 0
    for kind in SENT:
        rows.append(np.frombuffer(sent, kind, count, at).astype(np.uint64 if kind == np.uint64 else np.int64).view(np.int64))
        at += count * np.dtype(kind).itemsize
    return np.stack(rows)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with each value of its last column, ``text``, as (size, compressed bytes): whole
    texts are moved twice, and this halves them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.columns[-1].to_pylist()
            packed = pa.array([{"size": len(t), "packed": pa.compress(t, "zstd", asbytes=True)} for t in texts], PACKED)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], batch.schema.names)

    schema = docs.withColumn("text", F.struct(F.lit(0).cast("bigint").alias("size"), F.col("text").alias("packed"))).schema
    return docs.mapInArrow(pack, schema)


def unpacked(text: dict) -> bytes:
    return pa.decompress(text["packed"], text["size"], "zstd", asbytes=True) if text["size"] else b""


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, end to end, and where each value starts."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def found_suffixes(suffixes: DataFrame, parts: int, batch_size: int = 1 << 18) -> DataFrame:
    """Stretches of windows that stood earlier, and ``open`` ones whose anchor has other strings too."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = IndexFamily()

        def report(some: np.ndarray, is_open: bool) -> Iterator[pa.RecordBatch]:
            for start in range(0, some.shape[1], 100_000):
                part = some[:, start : start + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[DOC]), pa.array(part[COPY].astype(np.int32)), pa.array(part[START]), pa.array(part[WINDOWS]),
                     pa.array(np.full(part.shape[1], is_open))], ["place", "copy", "start", "windows", "open"])

        waiting: list[np.ndarray] = []
        for batch in small_batches(batches, 16):
            for settled, count, sent in zip(*[c.to_pylist() for c in batch.columns[1:]]):
                if settled:
                    yield from report(received(count, sent), False)
                else:
                    waiting.append(received(count, sent))
            if sum(x.shape[1] for x in waiting) >= batch_size:
                for some in family.add(np.concatenate(waiting, axis=1)):
                    yield from report(some, False)
                waiting = []
        if waiting:
            for some in family.add(np.concatenate(waiting, axis=1)):
                yield from report(some, False)
        yield from report(family.sharing_anchors(), True)

    return suffixes.repartition(max(1, parts // 8), "part").mapInArrow(scan, FOUND)


def repeated_spans(docs: DataFrame, bytes_per_task: int = 32_000_000) -> DataFrame:
    """(place, copy, spans) of texts with bytes that a repeated passage covers; see
    :func:`remove_repeated`. ``docs`` has place, copy and text as bytes."""
    per_task = bytes_per_task // 32  # suffixes; about one in 26 bytes is sampled
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 8 * max(1, math.ceil(size / bytes_per_task))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            place, copy = (batch.column(i).to_numpy() for i in (0, 1))
            found = [x for x in sampled_suffixes(*texts_of(batch.column(2))) if x.shape[1]]
            if found:
                suffixes = np.concatenate(found, axis=1)
                suffixes[COPY], suffixes[DOC] = copy[suffixes[DOC]], place[suffixes[DOC]]
                yield dealt(suffixes, parts)

    def index_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            found = []
            starts, windows = (batch.column(i).flatten().to_numpy() for i in (3, 4))
            lists = np.cumsum([0, *batch.column(3).value_lengths().to_pylist()])
            for i, (place, copy, text) in enumerate(zip(*[c.to_pylist() for c in batch.columns[:3]])):
                own = slice(lists[i], lists[i + 1])
                for suffixes in every_suffix(np.frombuffer(unpacked(text), np.uint8), starts[own], windows[own]):
                    suffixes[DOC], suffixes[COPY] = place, copy
                    found.append(suffixes)
            if found:
                yield dealt(np.concatenate(found, axis=1), dense_parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts, windows in zip(batch.column(2), batch.column(3)):
                start, windows = (x.values.to_numpy() for x in (starts, windows))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + windows + (PASSAGE - 1))[order])
                opens = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                spans.append(np.stack([start[opens], end[np.append(opens[1:], len(start)) - 1]], axis=1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.int64()))], ["place", "copy", "spans"])

    def by_text(found: DataFrame) -> DataFrame:
        each = found.groupBy("place", "copy").agg(F.collect_list(F.struct("start", "windows")).alias("all"))
        return each.select("place", "copy", F.col("all.start").alias("starts"), F.col("all.windows").alias("windows"))

    found = write_and_read(spark, found_suffixes(docs.mapInArrow(sample, SUFFIXES), parts), "repeated_stretches")
    unsure = found.where("open")
    dense_parts = 8 * max(1, math.ceil((unsure.agg(F.sum("windows")).first()[0] or 0) / per_task))
    texts = packed_texts(docs).join(by_text(unsure).hint("merge"), ["place", "copy"])
    windows = found_suffixes(texts.select("place", "copy", "text", "starts", "windows").mapInArrow(index_all, SUFFIXES), dense_parts)
    everything = found.where("not open").unionByName(windows.where("not open"))
    return by_text(everything).mapInArrow(merge, "place bigint, copy int, spans array<bigint>")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with ``kept``, its UTF-8 bytes that no repeated passage covers.

    A passage is repeated if its 100 bytes also start at a smaller doc_id, or earlier in the same
    document; all passages are judged on the whole input. ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed stretches) describe each text. Null texts are empty; a null doc_id comes
    first; different texts of one doc_id have a fixed order, and repeated rows are one document.
    Columns that already have a name of the result are replaced.
    """
    spark = docs.sparkSession
    made = ["kept", "n_bytes", "n_removed", "n_spans"]
    text = F.coalesce("text", F.lit(""))
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("place")
    plain = docs.select(place, F.hash(text).alias("copy"), text.cast("binary").alias("text"))
    spans = write_and_read(spark, repeated_spans(plain), "repeated_spans")
    others = F.struct(*[c for c in docs.columns if c not in ("text", *made)]).alias("others")
    joined = docs.select(others, place, F.hash(text).alias("copy"), text.cast("binary").alias("text"))
    joined = packed_texts(joined).join(spans.hint("merge"), ["place", "copy"], "left").select("others", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = unpacked(text)
                edges = [0, *(spans or []), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((kept, len(text), len(text) - len(kept), len(edges) // 2 - 1))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], ["others", *made])

    counts = [F.lit(0).cast("bigint").alias(c) for c in made[1:]]
    return joined.mapInArrow(cut, joined.select("others", F.col("text.packed").alias("kept"), *counts).schema).select("others.*", *made)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with a digest of the bytes that stay."""
    left = remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
