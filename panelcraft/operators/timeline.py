"""Questions about the quarters of each industry line: unbroken history, and growth that follows growth.

Quarters are compared by number, so a missing quarter is a gap and never closed up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import quarter_label, quarter_ordinal, safe_ratio

#: Pairs of an output growth and the labor growth that may follow it.
FOLLOWING = {
    "price_wage": ("price_growth", "avg_hourly_earnings_growth"),
    "quantity_employment": ("quantity_growth", "employment_thousands_growth"),
}


def present_quarters(levels: DataFrame, labor_panel: DataFrame, end: str) -> DataFrame:
    """(line_id, kind, quarter): quarters up to ``end`` with both output indexes, employment or wages."""
    output = levels.where(F.col("metric").isin("quantity_index", "price_index")).groupBy("line_id", "period").agg(
        F.count_distinct("metric").alias("n")).where(F.col("n") == 2).select("line_id", "period", F.lit("output").alias("kind"))
    labor = labor_panel.select("line_id", "period", F.explode(F.array(
        F.when(F.col("employment_thousands").isNotNull(), "employment"),
        F.when(F.col("avg_hourly_earnings").isNotNull(), "wage"))).alias("kind"))
    both = output.unionByName(labor).where(F.col("kind").isNotNull() & (F.col("period") <= end))
    return both.select("line_id", "kind", quarter_ordinal("period").alias("quarter"))


def common_history_start(levels: DataFrame, labor_panel: DataFrame, registry: DataFrame, end: str) -> DataFrame:
    """Per registry line, since when its output, employment and wages are known in every quarter up
    to ``end``, and how many quarters are missing after the first known one.

    Counted back from ``end``, the n-th present quarter lies n - 1 quarters before it as long as
    nothing is missing; the earliest such quarter is the start.
    """
    last = quarter_ordinal(F.lit(end))
    back = Window.partitionBy("line_id", "kind").orderBy(F.desc("quarter"))
    counted = present_quarters(levels, labor_panel, end).withColumn("n", F.row_number().over(back))
    unbroken = F.col("quarter") + F.col("n") - 1 == last
    found = counted.groupBy("line_id", "kind").agg(
        F.min(F.when(unbroken, F.col("quarter"))).alias("start"),
        (last - F.min("quarter") + 1 - F.count("*")).cast("int").alias("gaps"))
    kinds = ["output", "employment", "wage"]
    of_kind = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col(name)))
    wide = found.groupBy("line_id").agg(
        *[of_kind(k, "start").alias(f"{k}_start") for k in kinds],
        *[of_kind(k, "gaps").alias(f"{k}_gaps") for k in kinds])
    starts = [F.when(F.col(f"{k}_start").isNotNull(), quarter_label(f"{k}_start")) for k in kinds]
    known = reduce(Column.__and__, [s.isNotNull() for s in starts])
    return registry.select("line_id", "industry_name").join(wide, "line_id", "left").select(
        "line_id", "industry_name", *[s.alias(f"{k}_start") for s, k in zip(starts, kinds)], F.when(known, F.greatest(*starts)).alias("common_start"),
        *[f"{k}_gaps" for k in kinds])


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns; NULL for a single row or if either is constant."""
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(~constant, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def growth_lead_lag(view: DataFrame, labor_panel: DataFrame, start: str, end: str, max_lag: int = 4) -> DataFrame:
    """Correlation of a line's output growth with its labor growth 0 to ``max_lag`` quarters later.

    Each output quarter looks for its labor quarter by number, once per lag, so the join is on
    equal keys; both quarters lie in the window.
    """
    inside = F.col("period").between(start, end)

    def long(panel: DataFrame, side: int, *names: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(pair).alias("pair"), F.col(cols[side]).alias("value")) for pair, cols in FOLLOWING.items()])
        rows = panel.where(inside).select("line_id", *names, quarter_ordinal("period").alias("quarter"), F.explode(pairs).alias("p"))
        return rows.where(F.col("p.value").isNotNull()).select("line_id", *names, "quarter", "p.pair", F.col("p.value").alias("growth"))

    output = long(view, 0, "industry_name").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    output = output.withColumn("quarter", F.col("quarter") + F.col("lag"))
    labor = long(labor_panel, 1).withColumnRenamed("growth", "followed")
    return output.join(labor, ["line_id", "pair", "quarter"]).groupBy("line_id", "pair", "lag").agg(
        F.max("industry_name").alias("industry_name"), F.count("*").cast("int").alias("n_quarters"),
        correlation("growth", "followed").alias("correlation"))


def inflation_episodes(view: DataFrame, labor_panel: DataFrame, threshold: float, start: str, end: str) -> DataFrame:
    """Each line's longest runs of consecutive quarters with price growth above ``threshold``.

    Within a run, a quarter's number less its place among the rising quarters is the same, which
    groups the quarters. A change compounds the growth of all quarters of the run, and is NULL if any
    of them is unknown.
    """
    rising = view.where(F.col("period").between(start, end) & (F.col("price_growth") > threshold))
    place = F.row_number().over(Window.partitionBy("line_id").orderBy("period"))
    rising = rising.withColumn("run", quarter_ordinal("period") - place)
    labor = labor_panel.select("line_id", "period", "employment_thousands_growth", "avg_hourly_earnings_growth")
    change = lambda c: F.when(F.count(c) == F.count("*"), F.product(1 + F.col(c)) - 1)
    return rising.join(labor, ["line_id", "period"], "left").groupBy("line_id", "run").agg(
        F.max("industry_name").alias("industry_name"), F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count("*").cast("int").alias("n_quarters"), change("price_growth").alias("price_change"),
        change("quantity_growth").alias("quantity_change"), change("employment_thousands_growth").alias("employment_change"),
        change("avg_hourly_earnings_growth").alias("wage_change")).drop("run")


def productivity_panel(levels: DataFrame, labor_panel: DataFrame, registry: DataFrame, base: str) -> DataFrame:
    """Output per worker, real pay and labor cost of each line and quarter, 100 in the ``base`` quarter.

    Every level is taken relative to the line's own level in ``base``; a figure is NULL where a level
    it needs is unknown in either quarter, or would be a divisor of 0.
    """
    of = lambda metric: F.max(F.when(F.col("metric") == metric, F.col("value")))
    output = levels.where(F.col("metric").isin("quantity_index", "price_index")).groupBy("line_id", "period").agg(
        of("quantity_index").alias("q"), of("price_index").alias("p"))
    both = output.join(labor_panel.select("line_id", "period", F.col("employment_thousands").alias("e"), F.col("avg_hourly_earnings").alias("h"),
                                          F.col("avg_weekly_earnings").alias("w")), ["line_id", "period"])
    first = both.where(F.col("period") == base).select("line_id", *[F.col(c).alias(f"{c}0") for c in "qpehw"])
    r = both.join(first, "line_id", "left").join(registry.select("line_id", "industry_name"), "line_id", "left").select(
        "line_id", "period", "industry_name", *[safe_ratio(c, f"{c}0").alias(c) for c in "qpehw"])
    cost = F.col("e") * F.col("w")
    return r.select(
        "line_id", "period", "industry_name",
        (100 * safe_ratio("q", "e")).alias("output_per_worker"), (100 * safe_ratio("h", "p")).alias("real_hourly_pay"),
        (100 * safe_ratio(cost, "q")).alias("unit_labor_cost"), (100 * safe_ratio(F.col("p") * F.col("q"), cost)).alias("price_to_labor_cost"))
