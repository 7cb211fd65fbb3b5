"""The hierarchy that the registry's order and indents imply, and growth within it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_parents(registry: DataFrame, ids_per_range: int = 50_000) -> DataFrame:
    """(line_id, parent_line_id): the nearest line with a smaller id and a smaller indent.

    A line offers itself to every deeper indent, so a parent is the last offer before a line at the
    line's own indent. Line ids are cut into ranges: offers are ordered inside a range, and what
    earlier ranges offered is one row per range and indent. Lines without a parent have no row. The
    few distinct indents are read first.
    """
    lines = registry.select("line_id", "indent_level", F.floor(F.col("line_id") / ids_per_range).alias("range"))
    indents = sorted(r[0] for r in lines.select("indent_level").distinct().collect() if r[0] is not None)
    deeper = F.filter(F.array(*map(F.lit, indents)), lambda x: x > F.col("indent_level"))
    offers = lines.select("range", "line_id", F.explode(deeper).alias("indent"), F.col("line_id").alias("offer"))
    rows = offers.unionByName(lines.select("range", "line_id", F.col("indent_level").alias("indent"), F.lit(None).cast("bigint").alias("offer")))
    earlier = Window.partitionBy("indent", "range").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.max("offer").over(earlier)).where(F.col("offer").isNull())
    by_range = rows.groupBy("indent", "range").agg(F.max("offer").alias("last"))
    ranges = Window.partitionBy("indent").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = by_range.select("indent", "range", F.max("last").over(ranges).alias("before"))
    found = near.join(before, ["indent", "range"]).select("line_id", F.coalesce("near", "before").alias("parent_line_id"))
    return found.where(F.col("parent_line_id").isNotNull())


def sector_breakdown(endpoint: DataFrame, registry: DataFrame) -> DataFrame:
    """Each line's growth between two quarters against that of its parent line.

    ``price_rank`` orders the direct children of a parent from the highest price growth down.
    """
    names = registry.select("line_id", "industry_name")
    growth = endpoint.select("line_id", "price_growth", "quantity_growth")
    parent = growth.toDF("parent_line_id", "parent_price", "parent_quantity")
    rows = growth.join(line_parents(registry), "line_id").join(names, "line_id").join(
        names.toDF("parent_line_id", "parent_name"), "parent_line_id").join(parent, "parent_line_id", "left")
    siblings = Window.partitionBy("parent_line_id").orderBy(F.desc_nulls_last("price_growth"), "line_id")
    return rows.select(
        "line_id", "industry_name", "parent_line_id", "parent_name", "price_growth", "quantity_growth",
        (F.col("price_growth") - F.col("parent_price")).alias("price_gap"),
        (F.col("quantity_growth") - F.col("parent_quantity")).alias("quantity_gap"),
        F.when(F.col("price_growth").isNotNull(), F.row_number().over(siblings)).alias("price_rank"),
    )
