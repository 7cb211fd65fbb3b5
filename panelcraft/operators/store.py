"""Keyed upserts onto the level store and the raw series cache, and stored dimensions.

Parquet enforces no key, so an upsert is a keyed aggregate: every candidate row of a key
competes and one ordered ``max`` picks the winner. Merging is associative and idempotent, so
merging in batches, in any order, equals merging everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.schemas import INDUSTRIES
from panelcraft.sources.tables import fresh_location

INDEX_KEY = ["line_id", "period", "metric"]
SERIES_KEY = ["series_id", "period_month"]


def _winners(cands: DataFrame, key: list[str], owner: Column, best: Column) -> DataFrame:
    """``best`` of each key; the id and the period are the first two columns of ``key``.

    Spark sorts the rows of an aggregate that picks among structs. Few keys have more than one
    candidate, so the rows are dealt out first and sorted once, not before and after the shuffle,
    and by a number, which compares faster than the ids and periods, whose first letters agree.
    That number stands for the ``owner``, which the next steps combine rows by: its metrics of a period
    come to lie side by side, which also makes the written files smaller. Rows are dealt by period
    too, so a series re-landed by every fetch still spreads over many tasks.
    """
    number = f"_{key[0]}_owner"
    dealt = cands.withColumn(number, F.hash(owner)).repartition(number, key[1])
    return dealt.groupBy(number, *key).agg(best)


def merge_index_levels(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed index levels onto stored ones.

    ``history`` carries ``loaded_at`` or ``updated_at``; ``landed`` carries ``fetched_at``.
    Per (line_id, period, metric) the candidate with the latest time wins, then the larger
    value. Keys only in the history keep their stored value. After the merge a line holds one
    row per period and metric.
    """
    htime = "loaded_at" if "loaded_at" in history.columns else "updated_at"
    cands = history.select(*INDEX_KEY, "value", F.col(htime).alias("t")).unionByName(
        landed.select(*INDEX_KEY, "value", F.col("fetched_at").alias("t"))
    )
    best = F.max(F.struct(F.col("t"), F.col("value"))).alias("w")
    return _winners(cands.where(F.col("value").isNotNull()), INDEX_KEY, F.col("line_id"), best).select(
        *INDEX_KEY, F.col("w.value").alias("value"), F.col("w.t").alias("updated_at")
    )


def merge_series_points(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed series points onto the stored raw series cache.

    Per (series_id, period_month) the latest ``fetched_at`` wins; on a tie a non-NULL value
    beats NULL, then the larger value. Only M01..M12 rows take part.
    """
    cols = ["series_id", "year", "period", "period_month", "value", "fetched_at"]
    cands = history.select(*cols).unionByName(landed.select(*cols))
    cands = cands.where(F.col("period").isin([f"M{m:02d}" for m in range(1, 13)]))
    best = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("value"),  # NULL sorts below every value
            F.col("year"),
            F.col("period"),
        )
    ).alias("w")
    # The last two characters of a series id name its metric.
    industry = F.substring("series_id", F.lit(1), F.length("series_id") - 2)
    return _winners(cands, SERIES_KEY, industry, best).select(
        "series_id",
        F.col("w.year").alias("year"),
        F.col("w.period").alias("period"),
        "period_month",
        F.col("w.value").alias("value"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a table as Parquet to a new folder.

    Paths come from :func:`fresh_location` (a new version folder per write), so a job never
    overwrites its own input or anything an earlier run wrote; the write fails rather than
    replace an existing folder. Only a stream re-running one of its own micro-batches passes
    ``mode="overwrite"`` for that batch's folder. Spark's commit protocol leaves no partial
    output behind a committed folder (it carries ``_SUCCESS``).
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, name: str,
                   sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the work root and return the table read back.

    This cuts the lineage of a long plan at a table that lives in shared storage, so a lost
    executor recomputes from the written files, not from the raw inputs.
    """
    path = fresh_location(spark, name)
    write_table(df, path, sort_within=sort_within)
    return spark.read.schema(df.schema).parquet(path)


def conform_dimension(df: DataFrame, schema=INDUSTRIES) -> DataFrame:
    """Columns of the declared schema in order and type; columns the input lacks are NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def replace_dimension(spark: SparkSession, df: DataFrame, path: str, schema=INDUSTRIES) -> DataFrame:
    """A new full version of a stored dimension conformed to its schema; returns it read back.

    ``path`` is a new version folder; the newest version replaces every earlier one for readers.
    """
    write_table(conform_dimension(df, schema), path)
    return spark.read.schema(schema).parquet(path)
