"""Token ids in Arrow files of equal-length sequences that readers map into memory.

Each file is in Arrow's random-access format. A row is one sequence: its ids and two masks
are fixed-size lists, so sequence i of a batch lies at a fixed distance from its start and
is read without copying. Documents follow each other without gaps; only the last sequence of
a file is padded.

* ``ids``: the sequence's token ids, 16 bits each where the vocabulary allows, else 32
* ``real``: false for padding
* ``ends``: true at the last id of a document
* ``doc_ids``: the documents that end in this sequence, in order
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.tokens import END_ID, default_tokenizer, word_tokenizer
from panelcraft.llm.words import sized_batches
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import fresh_location, read_table

FILES = "file int, path string, n_docs bigint, n_tokens bigint"
DOCUMENTS = "file int, position bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path on it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("file:/", "file:///") if "://" not in path else path)
    return fs.LocalFileSystem(), path


def sequence_schema(length: int, bits: int) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.uint16() if bits == 16 else pa.uint32(), length)),
        ("real", pa.list_(pa.bool_(), length)),
        ("ends", pa.list_(pa.bool_(), length)),
        ("doc_ids", pa.list_(pa.int64())),
    ])


class SequenceWriter:
    """Writes documents' ids to one file, a batch of full sequences at a time."""

    def __init__(self, sink, length: int, bits: int, sequences: int = 512) -> None:
        self.schema, self.length = sequence_schema(length, bits), length
        self.kind, self.limit = np.uint16 if bits == 16 else np.uint32, length * sequences
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int]] = []
        self.held = self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.kind))
        self.held += len(ids)
        self.docs.append((doc_id, self.held - 1))
        self.n_docs, self.n_tokens = self.n_docs + 1, self.n_tokens + len(ids)
        if self.held >= self.limit:
            self._flush(self.held // self.length)

    def _flush(self, rows: int) -> None:
        size, all_ids = rows * self.length, np.concatenate(self.parts)
        ids = np.zeros(size, self.kind)
        used = min(size, len(all_ids))
        ids[:used] = all_ids[:used]
        done = [d for d in self.docs if d[1] < size]
        last = np.array([d[1] for d in done], np.int64)
        ends = np.zeros(size, bool)
        ends[last] = True
        offsets = np.searchsorted(last, np.arange(0, size + 1, self.length))
        masks = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(size) < used, ends)]
        names = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([d[0] for d in done], pa.int64()))
        self.writer.write_batch(pa.RecordBatch.from_arrays([*masks, names], schema=self.schema))
        self.parts, self.held = [all_ids[used:]], len(all_ids) - used
        self.docs = [(d, at - size) for d, at in self.docs[len(done):]]

    def close(self) -> None:
        if self.held:
            self._flush(math.ceil(self.held / self.length))
        self.writer.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, length: int = 2048,
                    docs_per_file: int = 20_000, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into sequence files in ascending doc_id order.

    One range of ids is one task and one file; null ids come first, rows of one id are ordered
    by text, a null text is empty. A task writes under a name of its own and renames the file
    when it is complete, so a repeated task replaces the file with an equal one. Returns the
    written list of files, one row each; an empty table has none.
    """
    spark = docs.sparkSession
    count = max(1, math.ceil(docs.count() / docs_per_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = word_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        bits = 16 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else 32
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        name, own = f"{root}/{number:06d}.arrow", f"{root}/.{number:06d}-{uuid.uuid4().hex}"
        writer = None
        with system.open_output_stream(own) as sink:
            writer = SequenceWriter(sink, length, bits)
            for batch in sized_batches(batches, 1, 256):
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.ids(batch.column(1).to_pylist(), end_id)):
                    writer.add(doc_id, ids)
            writer.close()
        if not writer.n_docs:
            system.delete_file(own)
            return
        system.move(own, name)
        address = f"{folder}/{number:06d}.arrow"
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), pa.array([address]), pa.array([writer.n_docs], pa.int64()),
             pa.array([writer.n_tokens], pa.int64())],
            ["file", "path", "n_docs", "n_tokens"],
        )

    ranged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(count, "doc_id")
    files = ranged.sortWithinPartitions("doc_id", "text").mapInArrow(write, FILES)
    return write_and_read(spark, files, "token_file_lists")


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a sequence file with its ids, in order; one batch is in use at a time."""
    system, name = file_system(path)
    source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    with source, pa.ipc.open_file(source) as reader:
        rest: list[np.ndarray] = []
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            ids = batch.column("ids").flatten().to_numpy()
            real = int(np.count_nonzero(batch.column("real").flatten().to_numpy(zero_copy_only=False)))
            ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
            start = 0
            for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends):
                yield doc_id, np.concatenate([*rest, ids[start:end]])
                rest, start = [], int(end)
            if start < real:
                rest.append(ids[start:real].copy())


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: its place in the whole stream and a digest.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over its ids as
    little-endian 32-bit integers. The only shared step is a running sum over the file list.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, start = [], row["base"]
                for position, (doc_id, ids) in enumerate(read_file(row["path"])):
                    rows.append((row["file"], position, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                kinds = (pa.int32(), *[pa.int64()] * 5)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["file", "position", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    tasks = max(1, files.count())
    return based.repartition(tasks, "file").mapInArrow(read, DOCUMENTS)


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to sequence files and list them as read back."""
    docs = read_table(spark, folder, "documents")
    files = write_sequences(docs, fresh_location(spark, "token_sequences"), default_tokenizer())
    return read_documents(files).select("doc_id", "start", "n_tokens", "ids_crc32")
