"""Exact 1-based positions in a sort order without funnelling a whole group into one task.

A window ``row_number`` over an unpartitioned (or coarsely partitioned) order sorts all of a
group's rows in a single task. Here rows are first cut into buckets that preserve the order
(value ranges read from a quantile sketch, or a caller's monotone bucket such as the top bits
of a hash); each (group, bucket) is numbered by its own small window, then shifted by the
sizes of the earlier buckets of its group. Those sizes are one small table (groups x buckets),
read once and joined back as a broadcast of known, bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_buckets(df: DataFrame, col: str, buckets: int = 64, rel_error: float = 0.001) -> Column:
    """Bucket number of ``col`` (NULL-free) from sketch boundaries: monotone in the value."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(x for x in df.approxQuantile(col, probs, rel_error) if x is not None))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col)))


def positions(df: DataFrame, order: list[str], groups: list[str] | None = None,
              bucket: Column | None = None, name: str = "position") -> DataFrame:
    """Adds ``name``: the row's 1-based position by ``order`` (ascending) within ``groups``.

    ``bucket`` must be monotone in the order (rows that sort earlier never get a larger
    bucket); by default it is a value bucket of the first order column.
    """
    groups = groups or []
    spark = df.sparkSession
    b = value_buckets(df, order[0]) if bucket is None else bucket
    t = df.withColumn("_bucket", b.cast("int"))
    sizes = t.groupBy(*groups, "_bucket").count().collect()
    running: dict[tuple, int] = {}
    rows = []
    for r in sorted(sizes, key=lambda r: (tuple(str(r[g]) for g in groups), r["_bucket"])):
        g = tuple(r[c] for c in groups)
        rows.append((*g, r["_bucket"], running.get(g, 0)))
        running[g] = running.get(g, 0) + r["count"]
    schema = ", ".join([f"`{c}` {t.schema[c].dataType.simpleString()}" for c in groups]
                       + ["_bucket int", "_offset bigint"])
    offsets = spark.createDataFrame(rows, schema)
    w = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    numbered = t.withColumn("_within", F.row_number().over(w))
    joined = numbered.join(F.broadcast(offsets), [*groups, "_bucket"], "left")
    return joined.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within")).cast("long")) \
        .drop("_bucket", "_within", "_offset")
