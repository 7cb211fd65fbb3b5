"""Labor side: crosswalk expansion, component roll-up, quarterly panel and its horizons.

The raw series cache is the largest table. After the keyed merge each (series, month) holds
one point, so the headline series is no longer hot. The points of an industry code and month,
one per metric, are put into one row first; only these rows join the crosswalk (Spark
broadcasts it only when its measured size is under the broadcast threshold; AQE splits a skewed
sort-merge partition otherwise) and are summed up per (line_id, period_month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import month_of, normalized_code, quarter_of, quarter_of_month, safe_ratio, year_of

LABOR_LEVELS = ["employment_thousands", "avg_hourly_earnings", "avg_weekly_earnings"]
EARNINGS = ["avg_hourly_earnings", "avg_weekly_earnings"]
# Series id suffix of each labor metric: CES + 8-digit industry code + data type.
SERIES_SUFFIX = {"employment_thousands": "01", "avg_hourly_earnings": "03", "avg_weekly_earnings": "11"}
META = ["industry_name", "indent_level", "is_private"]


def line_codes(crosswalk: DataFrame) -> DataFrame:
    """The distinct (line, normalised code) pairs of a crosswalk."""
    return crosswalk.select("bea_line_id", normalized_code("ces_industry_code").alias("ces_industry_code")).distinct()


def expand_series_ids(crosswalk: DataFrame) -> DataFrame:
    """Three series ids per distinct (line, normalised code): employment, hourly, weekly."""
    codes = line_codes(crosswalk)
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(s).alias("suffix")) for m, s in SERIES_SUFFIX.items()
    ])
    e = codes.select("bea_line_id", "ces_industry_code", F.explode(pairs).alias("m"))
    return e.select(
        "bea_line_id",
        "ces_industry_code",
        F.concat(F.lit("CES"), "ces_industry_code", F.col("m.suffix")).alias("series_id"),
        F.col("m.metric").alias("metric"),
    )


def map_series_to_lines(series: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(line_id, period_month, a column per metric) of non-NULL series points, a row per line and code.

    A series id is read from its ends: ``CES``, the industry code, the suffix of the metric.
    """
    sid = F.col("series_id")
    pts = series.where(F.col("value").isNotNull() & sid.startswith("CES")).select(
        F.substring(sid, F.lit(4), F.length(sid) - 5).alias("ces_industry_code"), F.substring(sid, -2, 2).alias("suffix"),
        "period_month", "value",
    ).where(F.col("suffix").isin(*SERIES_SUFFIX.values()))
    # Merged series keep the metrics of a code and month together, so most rows meet before the shuffle.
    per_code = pts.groupBy("ces_industry_code", "period_month").agg(
        *[F.max(F.when(F.col("suffix") == s, F.col("value"))).alias(m) for m, s in SERIES_SUFFIX.items()]
    )
    return per_code.join(line_codes(crosswalk), "ces_industry_code").select(
        F.col("bea_line_id").alias("line_id"), "period_month", *LABOR_LEVELS)


def labor_monthly_rollup(series: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One value per line, month and metric.

    Employment is summed over codes. An earnings metric is the employment-weighted mean when
    it has at least two values, the codes carrying it are exactly the codes with employment
    (weights pair with earnings by code) and the weights sum above 0; otherwise the plain mean.
    """
    per_code = map_series_to_lines(series, crosswalk)
    emp = F.col("employment_thousands")
    aggs = [
        F.sum(emp).alias("employment_thousands"),
        F.count(emp).cast("int").alias("n_employment_thousands"),
    ]
    for m in EARNINGS:
        e = F.col(m)
        both = e.isNotNull() & emp.isNotNull()
        aggs += [
            F.avg(e).alias(f"mean_{m}"),
            F.count(e).cast("int").alias(f"n_{m}"),
            F.count(F.when(both, 1)).alias(f"pairs_{m}"),
            F.sum(F.when(both, e * emp)).alias(f"ew_{m}"),
            F.sum(F.when(both, emp)).alias(f"w_{m}"),
        ]
    # Few codes share a line, so summing before the shuffle would only cost time. Whole years stay together,
    # and the quarters built from them find their months side by side.
    dealt = per_code.withColumn("_year", F.substring("period_month", 1, 4)).repartition("line_id", "_year")
    line = dealt.groupBy("line_id", "_year", "period_month").agg(*aggs)
    n_emp = F.col("n_employment_thousands")
    values = [F.struct(
        F.lit("employment_thousands").alias("metric"),
        F.col("employment_thousands").alias("value"),
        n_emp.alias("n_components"),
    )]
    for m in EARNINGS:
        n = F.col(f"n_{m}")
        weighted = (n >= 2) & (F.col(f"pairs_{m}") == n) & (n_emp == n) & (F.col(f"w_{m}") > 0)
        v = F.when(weighted, F.col(f"ew_{m}") / F.col(f"w_{m}")).otherwise(F.col(f"mean_{m}"))
        values.append(F.struct(F.lit(m).alias("metric"), v.alias("value"), n.alias("n_components")))
    out = line.select("line_id", "period_month", F.explode(F.array(*values)).alias("r"))
    return out.where(F.col("r.n_components") > 0).select(
        "line_id", "period_month", F.col("r.metric").alias("metric"),
        F.col("r.value").alias("value"), F.col("r.n_components").alias("n_components"),
    )


def monthly_view(rollup: DataFrame, registry: DataFrame) -> DataFrame:
    """Wide monthly labor panel: registry metadata with the three levels per line and month."""
    wide = rollup.groupBy("line_id", "period_month").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in LABOR_LEVELS]
    )
    return wide.join(registry.select("line_id", *META), "line_id").select(
        "line_id", *META, "period_month", *LABOR_LEVELS
    )


def quarterly_labor_panel(rollup: DataFrame) -> DataFrame:
    """Quarter means of the levels per line with quarter-on-quarter growth.

    Partial quarters count (``n_months`` tells how many months were present). Growth takes
    the last earlier non-NULL level of the line as the base (100, NULL, 110 gives NULL, 0,
    0.1); the first period is NULL; a zero base gives NULL.
    """
    # The rows of a month meet before the shuffle. Numbers as keys and one bit for each month seen
    # keep the aggregate in a hash table; labels are made for the quarters alone.
    months = F.bit_or(F.call_function("shiftleft", F.lit(1), month_of("period_month")))
    q = rollup.groupBy("line_id", year_of("period_month").alias("_year"), quarter_of_month("period_month").alias("_quarter")).agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in LABOR_LEVELS],
        F.coalesce(F.bit_count(months), F.lit(0)).alias("n_months"),
    ).withColumn("period", F.format_string("%d-Q%d", "_year", "_quarter")).drop("_year", "_quarter")
    w_prev = Window.partitionBy("line_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for m in LABOR_LEVELS:
        prev = F.last(F.col(m), ignorenulls=True).over(w_prev)
        cur = F.coalesce(F.col(m), prev)
        cols.append(safe_ratio(cur, prev).alias("_r_" + m))
    g = q.select("*", *cols)
    return g.select(
        "line_id",
        year_of("period").alias("year"),
        quarter_of("period").alias("quarter"),
        "period",
        "n_months",
        *LABOR_LEVELS,
        *[(F.col("_r_" + m) - 1).alias(m + "_growth") for m in LABOR_LEVELS],
    )


def labor_horizon_panel(panel: DataFrame, registry: DataFrame, excluded: list[int], start: str, end: str,
                        latest: str | None, horizon: str) -> DataFrame:
    """The labor panel over one horizon: quarters, first quarters of consecutive years, or start to end.

    Spans end at ``latest``, the last quarter of the output panel, where that is before ``end``, so
    that they match the spans of the output side.
    """
    spans_end = end if latest is None else min(end, latest)
    no_year = F.lit(None).cast("int").alias("year")
    if horizon == "quarterly":
        rows = panel.where(F.col("period").between(start, end)).select(
            "line_id", no_year, F.col("period").alias("period_start"), F.col("period").alias("period_end"),
            "employment_thousands_growth", "avg_hourly_earnings_growth",
        ).join(registry.select("line_id", "industry_name"), "line_id", "left")
    elif horizon == "yearly_q1":
        rows = labor_yearly_growth(panel, registry).where((F.col("period_start") >= start) & (F.col("period_end") <= spans_end))
    elif horizon == "endpoint":
        rows = labor_endpoint_growth(panel, registry, start, spans_end).withColumn("year", no_year)
    else:
        raise ValueError(f"unknown horizon {horizon!r}")
    rows = rows.where(~F.col("line_id").isin(*excluded)) if excluded else rows
    return rows.select(F.lit(horizon).alias("horizon"), "line_id", "industry_name", "year", "period_start", "period_end",
                       "employment_thousands_growth", "avg_hourly_earnings_growth")


def labor_lines(rollup: DataFrame, registry: DataFrame) -> DataFrame:
    """Labor-side industry dimension: registry rows of lines that have labor data."""
    return registry.join(rollup.select("line_id").distinct(), "line_id", "left_semi")


def _span(start: F.Column, end: F.Column) -> F.Column:
    return F.try_subtract(end, start) / F.nullif(start, F.lit(0.0))


def labor_endpoint_growth(panel: DataFrame, registry: DataFrame, start: str, end: str) -> DataFrame:
    """Employment and hourly-wage change per line between two exact quarters."""
    two = panel.where(F.col("period").isin(start, end))
    w = two.groupBy("line_id").agg(
        F.count(F.when(F.col("period") == start, 1)).alias("ns"),
        F.count(F.when(F.col("period") == end, 1)).alias("ne"),
        *[F.max(F.when(F.col("period") == p, F.col(m))).alias(f"{m}_{tag}")
          for m in ("employment_thousands", "avg_hourly_earnings") for p, tag in ((start, "s"), (end, "e"))],
    ).where((F.col("ns") > 0) & (F.col("ne") > 0))
    g = w.select(
        "line_id",
        F.lit(start).alias("period_start"),
        F.lit(end).alias("period_end"),
        *[_span(F.col(f"{m}_s"), F.col(f"{m}_e")).alias(m + "_growth")
          for m in ("employment_thousands", "avg_hourly_earnings")],
    )
    return g.join(registry.select("line_id", *META), "line_id", "left").select(
        "line_id", *META, "period_start", "period_end",
        "employment_thousands_growth", "avg_hourly_earnings_growth",
    )


def labor_yearly_growth(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Employment and hourly-wage growth per line from each Q1 to the next year's Q1."""
    # The next first quarter is the line's next row: a window in place of a self-join derives the panel once.
    line = Window.partitionBy("line_id").orderBy("year")
    nxt = (("year", "next_year"), ("employment_thousands", "e1"), ("avg_hourly_earnings", "h1"))
    q1 = panel.where((F.col("quarter") == 1) & F.col("line_id").isNotNull()).select(
        "line_id", "year", "employment_thousands", "avg_hourly_earnings", *[F.lead(c).over(line).alias(n) for c, n in nxt]
    )
    g = q1.where(F.col("next_year") == F.col("year") + 1).select(
        "line_id",
        "year",
        F.format_string("%d-Q1", F.col("year")).alias("period_start"),
        F.format_string("%d-Q1", F.col("year") + 1).alias("period_end"),
        _span(F.col("employment_thousands"), F.col("e1")).alias("employment_thousands_growth"),
        _span(F.col("avg_hourly_earnings"), F.col("h1")).alias("avg_hourly_earnings_growth"),
    )
    return g.join(registry.select("line_id", *META), "line_id", "left").select(
        "line_id", "year", *META, "period_start", "period_end",
        "employment_thousands_growth", "avg_hourly_earnings_growth",
    )
