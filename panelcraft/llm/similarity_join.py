"""Find all documents whose word n-gram sets have a Jaccard similarity above a threshold.

The search is a chosen-path join. A text's path starts at a run and is extended by tokens that a
hash of the path so far picks from the text's own set; texts with the same path share a bucket.
Similar texts share tokens and so keep meeting, while others part. Buckets too large to compare
are split by extending their paths; repeated runs make up for unlucky picks. What meets in a
bucket and looks alike is then compared exactly, on whole texts.

Copies are collapsed first, so a text that makes up a third of all rows is one item. No step
makes a row per pair: tasks compare the texts of a group and return one row per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.components import connected_components
from panelcraft.llm.words import WordTable, shingle_hashes, small_batches, split_words
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table

#: Tokens of a text that paths choose from: those with the smallest hashes.
SKETCH = 64
#: Sketches of two texts above the threshold have at least this similarity, but for one pair in
#: a million. Sketches differ most where one text contains the other: each token of the longer
#: one's is shared with a chance of the similarity.
SKETCH_LIKE = 0.35


class Shingles:
    """Sorted distinct 32-bit hashes of the word n-grams of a text."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.table = WordTable(lambda words: np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), 600_000)

    def __call__(self, text: str | None) -> np.ndarray:
        hashes = shingle_hashes(self.table(split_words(text)), self.width)
        return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def row_key() -> Column:
    """A hash that tells rows apart by doc_id and text."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def describe_texts(docs: DataFrame, width: int) -> DataFrame:
    """Key, size and sketch of each text's set; nothing for texts without words.

    The key is a 64-bit hash of the set, so texts of equal sets share it.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in small_batches(batches):
            sets = [shingles(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                pa.array([s[:SKETCH].view(np.int32) for s in sets], pa.list_(pa.int32())),
            ], ["doc_id", "row_key", "text_key", "sketch"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("row_key"), "text")
    return rows.mapInArrow(describe, "doc_id bigint, row_key bigint, text_key bigint, sketch array<int>")


def extend(path: Column, sketch: Column, branches: float) -> Column:
    """The paths that go on from ``path``: each token is chosen by its hash with the path, about
    ``branches`` of them in all."""
    limit = F.least(F.lit(1.0), F.lit(branches) / F.size(sketch)) * (1 << 20)
    return F.filter(F.transform(sketch, lambda t: F.xxhash64(path, t)), lambda h: F.pmod(h, F.lit(1 << 20)) < limit)


def buckets(texts: DataFrame, threshold: float, runs: int, most: int, depth: int) -> DataFrame:
    """Texts that share a path, as bucket and text_key, at most about ``most`` to a bucket.

    Buckets to compare that hold the same texts are kept once; large ones are all split, since
    each split can fail. Texts of a large bucket that meet no other text further on, or that still
    share a large one after ``depth`` tokens, are cut into parts that all get one text of the bucket.
    """
    spark, found, large = texts.sparkSession, None, None
    same = Window.partitionBy("texts", "n")
    starts = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(runs)), lambda r: extend(r, F.col("sketch"), 1 / threshold)))
    entries = texts.select("text_key", F.lit(0).cast("bigint").alias("parent"), F.explode(starts).alias("path"))
    for level in range(1, depth + 1):
        sizes = entries.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("texts")).where("n > 1")
        sizes = sizes.select("path", "n", ((F.col("n") > most) | (F.col("path") == F.min("path").over(same))).alias("kept"))
        shared = write_and_read(spark, entries.join(sizes, "path"), "path_buckets")
        small = shared.where(F.col("kept") & (F.col("n") <= most)).select(F.col("path").alias("bucket"), "text_key")
        found = small if found is None else found.unionByName(small)
        if large is not None:
            met = shared.select(F.col("parent").alias("path"), "text_key").distinct()
            found = found.unionByName(parts(large, large.join(met, ["path", "text_key"], "left_anti"), most))
        large = shared.where(F.col("n") > most).select("path", "text_key")
        if large.isEmpty():
            return found
        if level < depth:
            entries = large.join(texts, "text_key").select("text_key", F.col("path").alias("parent"), F.explode(
                extend(F.col("path"), F.col("sketch"), 1 / threshold)).alias("path"))
    return found.unionByName(parts(large, large, most))


def parts(large: DataFrame, rest: DataFrame, most: int) -> DataFrame:
    """The texts ``rest`` of the buckets ``large`` (both path and text_key), cut into buckets of
    about ``most``. Each part also gets the same one text of the whole bucket, which joins parts
    of nearly equal texts. Other paths of the same texts are cut differently."""
    own = F.xxhash64("path", "text_key")
    cuts = rest.groupBy("path").agg(F.ceil(F.count("*") / most).cast("int").alias("cuts"))
    dealt = rest.join(cuts, "path").select("path", "text_key", F.pmod(own, "cuts").cast("int").alias("part"))
    first = large.groupBy("path").agg(F.min(F.struct(own.alias("own"), "text_key")).alias("first")).join(cuts, "path").select(
        "path", "first.text_key", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("part"))
    return dealt.unionByName(first).select(F.xxhash64("path", "part").alias("bucket"), "text_key").distinct()


def shared_tokens(sets: Sequence[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many tokens each two sets share, adding up ``width`` tokens at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    both = count[token] > 1  # tokens of one set only match nothing
    owner, token = owner[both], (np.cumsum(count > 1) - 1)[token[both]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        start, end = np.searchsorted(token, (low, low + width))
        held = np.zeros((len(sets), min(width, int(token[-1]) + 1 - low)), np.float32)
        held[owner[start:end], token[start:end] - low] = 1
        total += held @ held.T
    return total


def alike(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Which two sets have at least the similarity ``threshold``; none is like itself here."""
    size, both = np.array([len(s) for s in sets], np.float32), shared_tokens(sets)
    linked = both * np.float32(1 + threshold) >= np.float32(threshold) * (size[:, None] + size[None]) - np.float32(1e-3)
    np.fill_diagonal(linked, False)
    return linked


def roots(linked: np.ndarray) -> np.ndarray:
    """For each item of a symmetric link matrix the first item that links lead to."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def runs_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of equal leading ``keys`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(key)]):
            if held and tuple(key[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(key[start])
    if held:
        yield pa.Table.from_batches(held)


def candidate_links(members: DataFrame) -> DataFrame:
    """Within each bucket, link texts of similar sketches: text a and a text b that it leads to."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in runs_of(batches, 1):
            if group.num_rows > 1:
                keys = group.column("text_key").to_numpy()
                root = roots(alike([np.array(s) for s in group.column("sketch").to_pylist()], SKETCH_LIKE))
                moved = np.flatnonzero(root != np.arange(len(root)))
                a += keys[moved].tolist()
                b += keys[root[moved]].tolist()
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = members.select("bucket", "text_key", "sketch").repartition("bucket").sortWithinPartitions("bucket", "text_key")
    return dealt.mapInArrow(link, "a bigint, b bigint")


def exact_links(docs: DataFrame, groups: DataFrame, threshold: float, width: int, most: int) -> DataFrame:
    """Compare the texts of each group exactly, from the documents' own words.

    ``groups`` has component, text_key, copies and the row_key of one document with that
    text. Returns for each text and tile its links (documents above the threshold) and a
    text that links lead to. Groups of more than ``most`` texts are compared tile by tile, so a
    task holds at most two blocks; counting links takes time with the square of the group.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in small_batches(batches):
            sets = pa.array([shingles(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("component", "text_key", "copies", "blocks", "block")), sets],
                                             ["component", "text_key", "copies", "blocks", "block", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, 3):
            keys, first = np.unique(group.column("text_key").to_numpy(), return_index=True)
            block, copies = (group.column(c).to_numpy()[first] for c in ("block", "copies"))
            tokens = group.column("tokens").take(pa.array(first)).to_pylist()
            linked = alike([np.frombuffer(t, np.uint32) for t in tokens], threshold)
            if group.column("low")[0].as_py() != group.column("high")[0].as_py():
                linked &= block[:, None] != block[None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(linked @ copies, pa.int64()), pa.array(keys[roots(linked)])], ["a", "links", "b"])

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    found = docs.select(row_key().alias("row_key"), "text").join(placed, "row_key")
    sets = found.select("component", "text_key", "copies", "blocks", "block", "text").mapInArrow(
        cut, "component bigint, text_key bigint, copies bigint, blocks int, block int, tokens binary")
    pair = lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))
    tiles = sets.withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
    tiles = tiles.select("component", "tile.low", "tile.high", "text_key", "copies", "block", "tokens")
    order = ["component", "low", "high"]
    return tiles.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a bigint, links bigint, b bigint")


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.9999,
                      most: int = 3000, tile: int = 1000, depth: int = 6) -> DataFrame:
    """Classes of documents joined by links of at least ``threshold`` between their texts.

    ``docs`` has doc_id and text. Returns one row per document: doc_id, row_key, class_id (the
    least doc_id of its class), n_links (other documents above the threshold, copies included)
    and ``first``, true for the one row that can stand for the class. Texts of fewer than
    ``width`` words equal only copies. Texts without words, null ones too, have no links and form
    classes of their own. ``recall`` is that of one pair exactly at the threshold whose bucket
    needs no split; it sets the number of runs. A task compares the sketches of at most about
    ``most`` texts, or the whole sets of two times ``tile``, at once.
    """
    spark = docs.sparkSession
    runs = math.ceil(-math.log(1 - recall))  # a run misses such a pair with chance 1/e
    rows = write_and_read(spark, describe_texts(docs, width), "text_sketches")
    known = rows.where("text_key is not null")
    texts = write_and_read(spark, known.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "row_key")).alias("doc"), F.max("sketch").alias("sketch")), "distinct_texts")
    members = buckets(texts.select("text_key", "sketch"), threshold, runs, most, depth)
    links = candidate_links(members.join(texts.select("text_key", "sketch"), "text_key"))
    groups = connected_components(links).withColumnRenamed("node", "text_key").join(texts, "text_key")
    exact = write_and_read(spark, exact_links(docs, groups.select("component", "text_key", "copies", "doc.row_key"), threshold, width, tile), "text_links")
    classes = connected_components(exact.where("a != b")).withColumnRenamed("node", "text_key")
    linked = exact.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    texts = texts.drop("sketch").join(linked, "text_key", "left").join(classes, "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))
    heads = texts.groupBy("component").agg(F.min("doc").alias("head"))
    texts = texts.join(heads, "component").select("text_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "head")
    return rows.drop("sketch").join(texts, "text_key", "left").select(
        "doc_id", "row_key",
        F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("text_key").isNull() | (F.struct("doc_id", "row_key").eqNullSafe(F.col("head")))).alias("first"),
    )


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of similar ones; texts without words all stay.

    Rows equal in doc_id and text are copies, and one of them stays.
    """
    found = similar_documents(docs, **options)
    stay = found.where("first").select(F.col("row_key").alias("_key")).distinct()
    keyed = docs.withColumn("_key", row_key())
    return keyed.join(stay, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    found = similar_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "n_links")
