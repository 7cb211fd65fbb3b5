"""Runs of words that repeat with a fixed period, and texts without their repetitions.

A run of period p is a stretch in which each word equals the one p places on. Periods are sought
octave by octave (P to 2P - 1): a document's words are cut into tiles that overlap by a few
periods, and a tile finds the stretches inside it by itself. Pieces of one run from several tiles
meet in a shuffle by document and period, which joins them to whole runs. So tiles stay small, and
neither a long document nor a long run is one piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.words import WordCodes, scramble, small_batches, split_words
from panelcraft.operators.store import write_and_read

#: Runs count from this many words and this many periods on.
MIN_WORDS, MIN_PERIODS = 24, 3
#: The first octave takes all periods under twice this; any run repeats so many words twice in a row.
SHORTEST_BLOCK = 8
TILE = "digest binary, first_octave int, last_octave int, start bigint, anchors int, codes binary"
PIECE = "digest binary, period bigint, start bigint, end bigint"


def tile_plan(n_words: int, base: int = 2048) -> Iterator[tuple[int, int, int, int, int]]:
    """Tiles of a text as (first block, last block, start, end, anchors) in words.

    Blocks of 8, 16 .. ``base`` words share their tiles; each longer block has tiles of its own. A
    tile starts one block before its first anchor and ends four blocks after its last one.
    """
    first, last = SHORTEST_BLOCK, base
    while first == SHORTEST_BLOCK or MIN_PERIODS * first <= n_words:
        step = 11 * last
        for anchor in range(0, n_words, step):
            start = max(0, anchor - last)
            yield first, last, start, min(n_words, anchor + step + 4 * last), anchor - start
        first = last = 2 * last


def cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of (digest, text) rows; equal words of a text have equal codes."""
    for batch in small_batches(batches):
        rows = []
        for digest, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes = WordCodes().encode(split_words(text)).astype(np.int32)
            if len(codes) >= MIN_WORDS:
                rows += [(digest, first, last, start, anchor, codes[start:end].tobytes())
                         for first, last, start, end, anchor in tile_plan(len(codes))]
        if rows:
            kinds = (pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["digest", "first_octave", "last_octave", "start", "anchors", "codes"])


def window_hashes(codes: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Hashes of all windows of 1, 2, 4 .. ``longest`` words, by their length."""
    found = {1: scramble(codes.astype(np.uint64) + np.uint64(1))}
    size = 1
    while size < longest and 2 * size <= len(codes):
        half = found[size]
        found[2 * size] = scramble(half[:-size] * np.uint64(0x9E3779B97F4A7C15) + half[size:])
        size *= 2
    return found


def common_extension(hashes: dict[int, np.ndarray], at: np.ndarray, shift: np.ndarray, block: int, back: bool) -> np.ndarray:
    """For each place, how many words (under ``block``) from there on equal those ``shift`` later.

    These are the values of the Z-function at the boundary ``at``, read only for the shifts asked
    for; ``back`` reads towards the start of the text.
    """
    reach = np.zeros(len(at), np.int64)
    size = block // 2
    while size:
        if size in hashes:
            h = hashes[size]
            left = at - reach - size if back else at + reach
            inside = (left >= 0) & (left + shift < len(h))
            left = np.where(inside, left, 0)
            same = inside & (h[left] == h[np.where(inside, left + shift, 0)])
            reach += np.where(same, size, 0)
        size //= 2
    return reach


def tile_pieces(codes: np.ndarray, first: int, last: int, anchor: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per octave of a tile: periods, starts and ends of the stretches whose words equal those one
    period on.

    Of a run that counts, each octave's anchors (one per block) include two in a row whose block is
    repeated one period later. Such blocks are joined and then extended at both ends.
    """
    hashes = window_hashes(codes, last)
    block = first
    while block <= last and block in hashes:
        h = hashes[block]
        low = 1 if block == SHORTEST_BLOCK else block
        count = (len(h) - 1 - anchor - low) // block + 1
        if count > 0:
            padded = np.concatenate([h, np.zeros(2 * block, np.uint64)])
            views = np.lib.stride_tricks.sliding_window_view(padded, 2 * block)[anchor::block][:count, low:]
            row, column = np.nonzero(views == h[anchor::block][:count, None])
            at, period = anchor + row * block, column + low
            known = at + period < len(h)
            at, period = at[known], period[known]
            if len(at):
                order = np.lexsort((at, period))
                at, period = at[order], period[order]
                opens = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (at[1:] != at[:-1] + block)]))
                closes = np.concatenate([opens[1:], [len(at)]]) - 1
                period, start, end = period[opens], at[opens], at[closes] + block
                yield (period, start - common_extension(hashes, start, period, block, True),
                       end + common_extension(hashes, end, period, block, False))
        block *= 2


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each tile, in words of the whole text."""
    for batch in small_batches(batches, 64):
        digests, columns = [], []
        for digest, first, last, start, anchor, codes in zip(*[c.to_pylist() for c in batch.columns]):
            for period, begin, end in tile_pieces(np.frombuffer(codes, np.int32), first, last, anchor):
                digests += [digest] * len(period)
                columns.append(np.stack([period, begin + start, end + start]))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), *map(pa.array, np.concatenate(columns, axis=1))],
                                             ["digest", "period", "start", "end"])


def text_digest() -> F.Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of each distinct text: digest, runs (start, length, period; by start, then period).

    A run has at least 24 words and three periods, its period is the smallest it has, and no
    neighbouring word continues it. Words are numbered from 0. Texts without runs, null and empty
    ones have no row. Equal texts share one row, so a text with very many copies is joined once.
    """
    tiles = docs.select(text_digest().alias("digest"), "text").mapInArrow(cut_tiles, TILE)
    pieces = tiles.mapInArrow(solve_tiles, PIECE).distinct()
    along = Window.partitionBy("digest", "period").orderBy("start", "end")
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("opens", F.coalesce((F.col("start") > before).cast("int"), F.lit(0)))
    stretches = pieces.withColumn("stretch", F.sum("opens").over(along)).groupBy("digest", "period", "stretch").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    long_enough = F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))
    # a run also repeats with the multiples of its period, over the same words
    runs = stretches.where(long_enough).groupBy("digest", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).select(
        "digest", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs"))


def without_repetitions(text: str | None, runs: list[dict] | None) -> str:
    """The words of a text joined by single spaces, of each run only its first period."""
    words = split_words(text)
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return " ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (see :func:`periodic_runs`; null if there are none) and ``collapsed``,
    the text without repetitions; columns that already have such a name are replaced.

    Texts meet their runs by sorting both, however few runs there are.
    """
    spark = docs.sparkSession
    runs = write_and_read(spark, periodic_runs(docs), "periodic_runs")
    others = F.struct(*[c for c in docs.columns if c not in ("text", "runs", "collapsed")]).alias("others")
    joined = docs.select(others, "text", text_digest().alias("digest")).join(runs.hint("merge"), "digest", "left").select("others", "text", "runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [without_repetitions(*row) for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "collapsed"])

    schema = joined.withColumn("collapsed", F.lit("")).schema
    return joined.mapInArrow(collapse, schema).select("others.*", "text", "runs", "collapsed")
