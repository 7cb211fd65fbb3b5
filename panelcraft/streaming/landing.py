"""Continuous landing of service responses onto the level store and the raw series cache.

Responses are read as a file stream. Each micro-batch is parsed, its error envelopes (or
failed statuses) are quarantined, and its good rows are written to a folder named by the
batch id; re-running a batch after a failure rewrites the same folder, and the checkpoint
records which batches are done, so a restart neither loses nor double-counts a response.
The store itself is the keyed merge of the stored history with every landed batch; because
the merge is associative, idempotent and order-free, that equals merging all responses at
once, in any arrival order and batching. Per-batch work is proportional to the batch, not
to the store; a compaction writes the merged store to a new folder when asked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcraft.operators.store import merge_index_levels, merge_series_points, write_table
from panelcraft.schemas import INDEX_RESPONSES, SERIES_RESPONSES
from panelcraft.sources import responses
from panelcraft.sources.tables import path_exists


def _run_landing(spark: SparkSession, source_dir: str, pattern: str, schema: StructType, root: str,
                 parse: Callable[[DataFrame], DataFrame], quarantine: Callable[[DataFrame], DataFrame],
                 files_per_trigger: int | None) -> None:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # a pattern in the path, unlike a filter on file names, also finds the part files of a folder
    stream = reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")

    def land(batch: DataFrame, batch_id: int) -> None:
        # A batch re-run after a failure rewrites its own folder; the checkpoint then marks it done.
        write_table(parse(batch), f"{root}/landed/batch_id={batch_id}", mode="overwrite")
        write_table(quarantine(batch), f"{root}/quarantine/batch_id={batch_id}", mode="overwrite")

    q = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def land_index_responses(spark: SparkSession, source_dir: str, pattern: str, registry: DataFrame, root: str,
                         files_per_trigger: int | None = None) -> None:
    """Stream the response files, or folders of them, matching ``pattern`` in ``source_dir`` into per-batch level folders."""
    _run_landing(
        spark, source_dir, pattern, INDEX_RESPONSES, root,
        lambda b: responses.load_index_responses(b, registry),
        responses.index_response_errors, files_per_trigger,
    )


def index_store(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """The level store: stored history merged with every landed batch under ``root``."""
    schema = "line_id bigint, period string, metric string, value double, response_id bigint, fetched_at timestamp"
    return merge_index_levels(history, _landed_ddl(spark, root, schema))


def land_series_responses(spark: SparkSession, source_dir: str, pattern: str, root: str,
                          files_per_trigger: int | None = None) -> None:
    """Stream the response files, or folders of them, matching ``pattern`` in ``source_dir`` into per-batch point folders."""
    _run_landing(
        spark, source_dir, pattern, SERIES_RESPONSES, root,
        responses.load_series_responses, responses.series_response_errors, files_per_trigger,
    )


def series_store(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """The raw series cache: stored points merged with every landed batch under ``root``."""
    schema = ("series_id string, year int, period string, period_month string, value double, "
              "response_id bigint, fetched_at timestamp")
    return merge_series_points(history, _landed_ddl(spark, root, schema))


def _landed_ddl(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    path = f"{root}/landed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)
