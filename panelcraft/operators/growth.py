"""Output-side growth: quarter-on-quarter, start-to-end and Q1-to-Q1 horizons.

Every per-line computation is a window or an aggregate partitioned by ``line_id``. The
merged levels (one row per line, period and metric, so no line is hot) are hash-partitioned
once by ``line_id``; the metric pivot and the ordered window both reuse that exchange. Lines
are short (tens of quarters), so each window partition stays small and the work spreads over
as many tasks as there are lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import quarter_of, safe_ratio, sign_case, year_of

LEVEL_METRICS = ["quantity_index", "price_index"]
GROWTH_METRICS = ["quantity_growth", "price_growth", "quantity_price_ratio"]
META = ["industry_name", "indent_level", "is_private"]


def _pivot_levels(levels: DataFrame, key: list[str]) -> DataFrame:
    """(key..., q, p) from long level rows; one value per key and metric after the merge."""
    return levels.repartition("line_id").groupBy(*key).agg(
        F.max(F.when(F.col("metric") == "quantity_index", F.col("value"))).alias("q"),
        F.max(F.when(F.col("metric") == "price_index", F.col("value"))).alias("p"),
    )


def _qoq(level: str, w_prev: Window, first: F.Column) -> F.Column:
    """Growth of one index against the last earlier value of the line (gaps carry forward)."""
    prev = F.last(F.col(level), ignorenulls=True).over(w_prev)
    cur = F.col(level)
    return (
        F.when(first, F.lit(0.0))
        .when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
        .when(cur.isNull(), F.lit(0.0))
        .otherwise(cur / prev - 1)
    )


def quarterly_growth_wide(levels: DataFrame) -> DataFrame:
    """Per (line_id, period) with either index: quantity_growth, price_growth, ratio.

    A line's first period has growth 0.0 for both indexes; a period missing an index has 0.0
    growth when an earlier value exists; a previous level of 0 gives NULL. Lines lacking one
    index entirely get no growth at all.
    """
    wide = _pivot_levels(levels.where(F.col("metric").isin(*LEVEL_METRICS)), ["line_id", "period"])
    line = Window.partitionBy("line_id")
    ordered = line.orderBy("period")
    w_prev = ordered.rowsBetween(Window.unboundedPreceding, -1)
    first = F.row_number().over(ordered) == 1
    g = (
        wide.withColumn("has_q", F.max(F.col("q").isNotNull()).over(line))
        .withColumn("has_p", F.max(F.col("p").isNotNull()).over(line))
        .withColumn("quantity_growth", _qoq("q", w_prev, first))
        .withColumn("price_growth", _qoq("p", w_prev, first))
        .where(F.col("has_q") & F.col("has_p"))
    )
    return g.select(
        "line_id",
        "period",
        "quantity_growth",
        "price_growth",
        safe_ratio("quantity_growth", "price_growth").alias("quantity_price_ratio"),
    )


def index_growth_observations(levels: DataFrame, growth: DataFrame | None = None) -> DataFrame:
    """Index rows plus quantity_growth, price_growth and quantity_price_ratio rows, long.

    ``growth`` is :func:`quarterly_growth_wide` of the levels, if the caller has it written.
    """
    growth = quarterly_growth_wide(levels) if growth is None else growth
    index_rows = levels.where(F.col("metric").isin(*LEVEL_METRICS)).select(
        "line_id", "period", "metric", "value"
    )
    growth_rows = growth.unpivot(["line_id", "period"], GROWTH_METRICS, "metric", "value")
    return index_rows.unionByName(growth_rows.where(F.col("value").isNotNull()))


def growth_view(growth: DataFrame, registry: DataFrame) -> DataFrame:
    """Wide quarterly output panel: registry metadata with growth and ratio per line and quarter.

    ``growth`` is :func:`quarterly_growth_wide`; quarters without any known growth are left out.
    """
    g = growth.where(F.coalesce("quantity_growth", "price_growth").isNotNull()).withColumnRenamed(
        "quantity_price_ratio", "qp_ratio")
    reg = registry.select("line_id", *META)
    return g.join(reg, "line_id").select(
        "line_id", *META, "period", "quantity_growth", "price_growth", "qp_ratio"
    )


def sign_cases(view: DataFrame) -> DataFrame:
    return view.select(
        "line_id", "period", "quantity_growth", "price_growth",
        sign_case("quantity_growth", "price_growth").alias("qp_sign_case"),
    )


def _span_growth(start: F.Column, end: F.Column) -> F.Column:
    """(end - start) / start, 0.0 when the start level is 0, NULL when either is missing."""
    return F.when(start.isNull() | end.isNull(), F.lit(None).cast("double")).when(
        start == 0, F.lit(0.0)
    ).otherwise((end - start) / start)


def _span_ratio(q: F.Column, p: F.Column) -> F.Column:
    return F.when(q.isNull() | p.isNull(), F.lit(None).cast("double")).when(
        p == 0, F.lit(0.0)
    ).otherwise(q / p)


def _attach_meta(df: DataFrame, registry: DataFrame) -> DataFrame:
    return df.join(registry.select("line_id", *META), "line_id", "left")


def endpoint_growth(levels: DataFrame, registry: DataFrame, start: str, end: str) -> DataFrame:
    """Quantity and price growth per line between two exact quarters, with ratio and sign case."""
    two = levels.where(F.col("period").isin(start, end) & F.col("metric").isin(*LEVEL_METRICS))
    w = two.groupBy("line_id").agg(
        F.max(F.when((F.col("period") == start) & (F.col("metric") == "quantity_index"), F.col("value"))).alias("qs"),
        F.max(F.when((F.col("period") == end) & (F.col("metric") == "quantity_index"), F.col("value"))).alias("qe"),
        F.max(F.when((F.col("period") == start) & (F.col("metric") == "price_index"), F.col("value"))).alias("ps"),
        F.max(F.when((F.col("period") == end) & (F.col("metric") == "price_index"), F.col("value"))).alias("pe"),
    ).where(F.col("qs").isNotNull() & F.col("qe").isNotNull())
    g = w.select(
        "line_id",
        F.lit(start).alias("period_start"),
        F.lit(end).alias("period_end"),
        _span_growth(F.col("qs"), F.col("qe")).alias("quantity_growth"),
        _span_growth(F.col("ps"), F.col("pe")).alias("price_growth"),
    )
    g = g.withColumn("qp_ratio", _span_ratio(F.col("quantity_growth"), F.col("price_growth")))
    g = g.withColumn("qp_sign_case", sign_case("quantity_growth", "price_growth"))
    return _attach_meta(g, registry).select(
        "line_id", *META, "period_start", "period_end",
        "quantity_growth", "price_growth", "qp_ratio", "qp_sign_case",
    )


def yearly_growth(levels: DataFrame, registry: DataFrame) -> DataFrame:
    """Growth per line from each Q1 to the next year's Q1 (consecutive years only)."""
    q1 = levels.where((quarter_of("period") == 1) & F.col("metric").isin(*LEVEL_METRICS))
    wide = _pivot_levels(q1.where(F.col("line_id").isNotNull()).withColumn("year", year_of("period")), ["line_id", "year"])
    # The next first quarter is the line's next row: a window in place of a self-join derives the levels once.
    line = Window.partitionBy("line_id").orderBy("year")
    pair = wide.select("*", *[F.lead(c).over(line).alias(n) for c, n in (("year", "next_year"), ("q", "q1"), ("p", "p1"))])
    g = pair.where(F.col("next_year") == F.col("year") + 1).select(
        "line_id",
        "year",
        F.format_string("%d-Q1", F.col("year")).alias("period_start"),
        F.format_string("%d-Q1", F.col("year") + 1).alias("period_end"),
        _span_growth(F.col("q"), F.col("q1")).alias("quantity_growth"),
        _span_growth(F.col("p"), F.col("p1")).alias("price_growth"),
    )
    g = g.withColumn("qp_ratio", _span_ratio(F.col("quantity_growth"), F.col("price_growth")))
    g = g.withColumn("qp_sign_case", sign_case("quantity_growth", "price_growth"))
    return _attach_meta(g, registry).select(
        "line_id", "year", *META, "period_start", "period_end",
        "quantity_growth", "price_growth", "qp_ratio", "qp_sign_case",
    )


def latest_period(view: DataFrame) -> DataFrame:
    """One-row table holding the latest period of a panel."""
    return view.agg(F.max("period").alias("latest_period"))


def horizon_panel(view: DataFrame, levels: DataFrame, registry: DataFrame, profile: str,
                  start: str, end: str, horizon: str, latest: str | None = None) -> DataFrame:
    """The output panel for a profile, window and horizon, the window end clamped to the data.

    The effective end is the lesser of ``end`` and the latest period of the whole view. The
    endpoint horizon needs that end as a literal quarter, so its one-row value is read first
    (a single scalar, not data); a caller that already knows the view's latest period passes
    it as ``latest``.
    """
    from panelcraft.operators.filters import profile_line_exclusions

    excluded = profile_line_exclusions(profile)
    if latest is None:
        latest = view.agg(F.max("period")).first()[0]
    eff_end = end if latest is None else min(end, latest)
    if horizon == "quarterly":
        p = view.where((F.col("period") >= start) & (F.col("period") <= eff_end)).select(
            "line_id", "industry_name", F.lit(None).cast("int").alias("year"),
            F.col("period").alias("period_start"), F.col("period").alias("period_end"),
            "quantity_growth", "price_growth", "qp_ratio",
        )
    elif horizon == "yearly_q1":
        p = yearly_growth(levels, registry).where(
            (F.col("period_start") >= start) & (F.col("period_end") <= eff_end)
        ).select(
            "line_id", "industry_name", "year", "period_start", "period_end",
            "quantity_growth", "price_growth", "qp_ratio",
        )
    elif horizon == "endpoint":
        p = endpoint_growth(levels, registry, start, eff_end).select(
            "line_id", "industry_name", F.lit(None).cast("int").alias("year"),
            "period_start", "period_end", "quantity_growth", "price_growth", "qp_ratio",
        )
    else:
        raise ValueError(f"unknown horizon {horizon!r}")
    if excluded:
        p = p.where(~F.col("line_id").isin(*excluded))
    return p.select(
        F.lit(horizon).alias("horizon"), "line_id", "industry_name", "year", "period_start",
        "period_end", "quantity_growth", "price_growth", "qp_ratio",
        sign_case("quantity_growth", "price_growth").alias("qp_sign_case"),
    )
