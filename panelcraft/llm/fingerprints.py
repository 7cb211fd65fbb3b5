"""SimHash fingerprints of texts and the search for near ones.

Every pair of neighbouring words is a term. The bits of its hash vote, with the term's weight,
for or against each bit of the fingerprint, so texts with most of their terms in common differ in
few bits. To find all fingerprints within a small radius, their bits are cut into two more blocks
than the radius: near fingerprints then agree on at least two whole blocks, and one table per pair
of blocks, keyed by those bits, brings them together. Edited copies lie further apart than such
blocks can tell, so they are counted by comparing each query with all fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.words import WordTable, scramble, shingle_hashes, small_batches, split_words

BITS = 128
#: Bits in which edited copies differ at most, but for one in a thousand: measured on texts with
#: single words changed, a passage replaced or the end cut off, and a similarity of their sets of
#: five-word runs of at least 0.8.
EDITED_BITS = 32


def votes(terms: np.ndarray, chunk: int = 1 << 15) -> np.ndarray:
    """Weighted votes of 64-bit term hashes for each of :data:`BITS` bits. A term weighs more the
    more often it occurs, by the logarithm of its count."""
    terms, count = np.unique(terms, return_counts=True)
    weight, total = (1 + np.log(count)).astype(np.float32), np.zeros(BITS)
    for i in range(0, len(terms), chunk):
        part = terms[i : i + chunk]
        wide = np.column_stack([part, scramble(part ^ np.uint64(0x5851F42D4C957F2D))])
        bits = np.unpackbits(wide.view(np.uint8), axis=1).astype(np.float32)
        total += 2 * (weight[i : i + chunk] @ bits) - weight[i : i + chunk].sum()
    return total


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` without the texts that ``columns`` names, and with the fingerprint of each under the
    given name: :data:`BITS` bits as hexadecimal digits.

    A null text equals an empty one, whose bits are all 0; texts of equal words have equal
    fingerprints. Every text is read whole.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` string" for n in columns.values()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(lambda words: np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), 600_000)
        mark = lambda text: np.packbits(votes(shingle_hashes(table(split_words(text)), 2)) > 0).tobytes().hex()
        for batch in small_batches(batches):
            marks = [pa.array(map(mark, batch.column(c).to_pylist()), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *marks],
                                             [*(f.name for f in kept), *columns.values()])

    return docs.select(*[f.name for f in kept], *columns).mapInArrow(add, schema)


def distance(a: str | Column, b: str | Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    bits = lambda x, i: F.conv(F.substring(x, i, 8), 16, 10).cast("bigint")
    return sum((F.bit_count(bits(a, i).bitwiseXOR(bits(b, i))) for i in range(1, BITS // 4, 8)), F.lit(0))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return F.lit(1.0) - distance(a, b) / BITS


def block_keys(fingerprint: str, radius: int) -> Column:
    """The key of a fingerprint in each table: the table's number and the digits of its two blocks."""
    blocks, digits = radius + 2, BITS // 4
    edges = [i * digits // blocks for i in range(blocks + 1)]
    part = lambda i: F.substring(fingerprint, edges[i] + 1, edges[i + 1] - edges[i])
    return F.array(*[F.concat(F.lit(f"{n}:"), part(i), F.lit(":"), part(j)) for n, (i, j) in enumerate(combinations(range(blocks), 2))])


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query: query, found and bits.

    Both inputs have a column fingerprint; each distinct value is searched once, so copies do not
    multiply. A pair that meets in several tables is returned once: by the first in which it meets.
    """
    keyed = lambda df, name: df.select(F.col("fingerprint").alias(name)).where(f"{name} is not null").distinct().withColumn(
        f"{name}_keys", block_keys(name, radius))
    left = keyed(queries, "query").select("*", F.explode("query_keys").alias("key"))
    right = keyed(fingerprints, "found").select("*", F.explode("found_keys").alias("key"))
    first = F.filter(F.arrays_zip("query_keys", "found_keys"), lambda k: k["query_keys"] == k["found_keys"])[0]["query_keys"]
    return left.join(right, "key").where(F.col("key") == first).select(
        "query", "found", distance("query", "found").alias("bits")).where(F.col("bits") <= radius)


def in_blocks(fingerprints: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
    """``fingerprints`` (fingerprint, n) in blocks of about ``rows``, one row each, and their number."""
    blocks = max(1, math.ceil(fingerprints.count() / rows))
    dealt = fingerprints.groupBy(F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)).alias(f"{name}_block"))
    return dealt.agg(F.collect_list(F.struct("fingerprint", "n")).alias(name)), blocks


def near_counts(documents: DataFrame, queries: Column, radius: int = EDITED_BITS, rows: int = 32_768) -> DataFrame:
    """For each fingerprint of a document that ``queries`` picks, how many documents lie within
    ``radius`` bits of it, itself included: fingerprint and near_documents.

    Blocks of queries are copied to every block of about ``rows`` fingerprints, and a task returns one
    row per query that has near ones. The time grows with the number of queries times that of
    fingerprints. The copies are shuffled, never broadcast: Spark judges their size before they are made.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (names, left, _), (_, right, n) = (unpacked(batch.column(c)[i].values) for c in ("query", "found"))
                near = np.zeros(len(left), np.int64)
                for k in range(0, len(left), 64):
                    part = left[k : k + 64, None]
                    bits = np.bitwise_count(part[..., 0] ^ right[:, 0]) + np.bitwise_count(part[..., 1] ^ right[:, 1])
                    row, column = np.nonzero(bits <= radius)
                    near[k : k + 64] = np.bincount(row, n[column], len(part))
                some = np.flatnonzero(near)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(some)), pa.array(near[some])], ["fingerprint", "near"])

    marked = documents.where("fingerprint is not null")
    found, n_found = in_blocks(marked.groupBy("fingerprint").agg(F.count("*").alias("n")), "found", rows)
    query, _ = in_blocks(marked.where(queries).groupBy("fingerprint").agg(F.count("*").alias("n")), "query", 2048)
    copies = query.withColumn("found_block", F.explode(F.expr(f"sequence(0L, {n_found - 1}L)")))
    # a given number of partitions keeps blocks, small but slow to compare, from being joined into few tasks
    dealt = lambda blocks: blocks.repartition(n_found, "found_block")
    tiles = dealt(found).hint("merge").join(dealt(copies), "found_block")
    near = tiles.select("query", "found").mapInArrow(count, "fingerprint string, near bigint")
    return near.groupBy("fingerprint").agg(F.sum("near").alias("near_documents"))


def unpacked(block: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The fingerprints of a block, their bits as two numbers each, and how many documents have them."""
    names = block.field("fingerprint")
    bits = np.frombuffer(bytes.fromhex("".join(names.to_pylist())), np.uint64).reshape(-1, 2)
    return names, bits, block.field("n").to_numpy()
