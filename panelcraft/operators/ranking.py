"""Rankings, peaks and outlier flags.

Top-k reports use ``orderBy().limit(n)`` (Spark plans a ``TakeOrderedAndProject``: each task
keeps its own top n, so nothing large meets in one place). Panel-wide statistics are one-row
aggregates; their few scalars are read once and applied as literals. Exact quartiles of a
large column are found without gathering the column: an approximate sketch brackets each
order statistic, and only the values inside the bracket are counted and taken exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.positions import positions
from panelcraft.operators.store import write_and_read

INF = float("inf")


def finite(col: Column | str) -> Column:
    """True for non-NULL, non-NaN, finite values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` (window over n rows only)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_and_bottom(df: DataFrame, value_col: str, n: int, cols: list[str]) -> DataFrame:
    """Side ``top``: n largest values; side ``bottom``: n smallest; ties to the smaller line_id."""
    top = ranked_top(df, [F.desc(value_col), F.asc("line_id")], n).withColumn("side", F.lit("top"))
    bottom = ranked_top(df, [F.asc(value_col), F.asc("line_id")], n).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", *cols)


def _listed(df: DataFrame, names: list[str] | None) -> DataFrame:
    return df if names is None else df.where(F.col("industry_name").isin(*names))


def top_bottom_ratio(endpoint: DataFrame, n: int = 5, names: list[str] | None = None,
                     min_abs_price: float = 0.005) -> DataFrame:
    rows = _listed(endpoint, names).where(
        (F.abs("price_growth") >= min_abs_price) & finite("qp_ratio")
    )
    return top_and_bottom(rows, "qp_ratio", n, ["line_id", "industry_name", "qp_ratio"])


def latest_year_ranking(yearly: DataFrame, n: int = 5, names: list[str] | None = None,
                        min_abs_price: float = 0.005) -> DataFrame:
    latest = yearly.agg(F.max("year")).first()[0]
    rows = _listed(yearly.where(F.col("year") == F.lit(latest)), names).where(
        (F.abs("price_growth") >= min_abs_price) & finite("qp_ratio")
    )
    return top_and_bottom(rows, "qp_ratio", n, ["line_id", "industry_name", "year", "qp_ratio"])


def average_ratio_ranking(panel: DataFrame, n: int = 5, names: list[str] | None = None,
                          min_abs_price: float = 0.005) -> DataFrame:
    """Top and bottom lines by their mean quarterly ratio (mean of ratios)."""
    from panelcraft.functions import sign_case

    rows = _listed(panel, names)
    g = rows.groupBy("line_id").agg(
        F.max("industry_name").alias("industry_name"),
        F.avg("qp_ratio").alias("avg_qp_ratio"),
        F.avg("price_growth").alias("avg_price_growth"),
        F.min_by(sign_case("quantity_growth", "price_growth"), F.col("period")).alias("first_sign_case"),
    ).where((F.abs("avg_price_growth") >= min_abs_price) & finite("avg_qp_ratio"))
    return top_and_bottom(
        g, "avg_qp_ratio", n, ["line_id", "industry_name", "avg_qp_ratio", "avg_price_growth", "first_sign_case"]
    )


def most_volatile(view: DataFrame, value_col: str = "qp_ratio", n: int = 5) -> DataFrame:
    g = view.where(finite(value_col)).groupBy("line_id").agg(
        F.max("industry_name").alias("industry_name"),
        F.max(F.abs(value_col)).alias("max_abs_ratio"),
    )
    return ranked_top(g, [F.desc("max_abs_ratio"), F.asc("line_id")], n).select(
        "rank", "line_id", "industry_name", "max_abs_ratio"
    )


def rank_by_metric(compared: DataFrame, names: list[str] | DataFrame,
                   metrics: tuple[str, ...] = ("price_growth", "avg_hourly_earnings_growth"),
                   order: str = "value") -> DataFrame:
    """Listed lines complete in the chosen metrics, positioned by value or by list order.

    ``names`` is a list, or a table of names (an ``industry_name`` column) matched by a semi
    join, so a long list never becomes a literal in the plan.
    """
    if not 1 <= len(metrics) <= 2:
        raise ValueError("one or two metrics")
    if isinstance(names, DataFrame):
        if order == "list":
            raise ValueError("list order needs the names as a list")
        rows = compared.join(names.select("industry_name").distinct(), "industry_name", "left_semi")
    else:
        rows = compared.where(F.col("industry_name").isin(*names))
    for m in metrics:
        rows = rows.where(F.col(m).isNotNull())
    v1 = F.col(metrics[0])
    v2 = F.col(metrics[1]) if len(metrics) == 2 else F.lit(None).cast("double")
    rows = rows.select("line_id", "industry_name", v1.alias("value_1"), v2.alias("value_2"))
    if order == "value":
        rows = positions(rows, ["value_1", "line_id"])
    elif order == "list":
        rows = rows.withColumn("position", F.array_position(F.array(*[F.lit(x) for x in names]),
                                                             F.col("industry_name")))
    else:
        raise ValueError(f"unknown order {order!r}")
    return rows.select(F.col("position").cast("int").alias("position"), "line_id", "industry_name",
                       "value_1", "value_2")


def series_peaks(view: DataFrame, column: str = "price_growth", n: int = 2) -> DataFrame:
    """Per line, the n finite rows with the largest absolute value, ties to the earlier period."""
    w = Window.partitionBy("line_id").orderBy(F.desc(F.abs(column)), F.asc("period"))
    r = view.where(finite(column)).select(
        "line_id", "period", F.col(column).alias("value"), F.row_number().over(w).alias("peak_rank")
    )
    return r.where(F.col("peak_rank") <= n).select(
        "line_id", F.col("peak_rank").cast("int").alias("peak_rank"), "period", "value"
    )


def exact_quantiles(df: DataFrame, col: str, probs: list[float], error: float = 0.001) -> list[float | None]:
    """Exact quantiles with linear interpolation at position p(n - 1) over non-NULL values.

    No task sorts or gathers the column: a sketch with rank error ``error`` brackets every
    value needed, one pass counts the values below each bracket, and the distinct values inside
    the brackets, a share of about 4 times ``error`` each, are counted and searched.
    """
    v = F.col("v")
    vals = write_and_read(df.sparkSession, df.select(F.col(col).cast("double").alias("v")).where(v.isNotNull() & ~F.isnan(v)),
                          "quantile_values")
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    margin = 2 * error + 2 / n
    edges = vals.approxQuantile("v", [min(1.0, max(0.0, r / n + side)) for r in ranks for side in (-margin, margin)], error)
    low = [-math.inf if r / n <= margin else x for r, x in zip(ranks, edges[::2])]
    high = [math.inf if r / n + margin >= 1 else x for r, x in zip(ranks, edges[1::2])]
    below = vals.agg(*[F.count_if(v < x) for x in low]).first()
    inside = sorted(vals.where(reduce(Column.__or__, [v.between(a, b) for a, b in zip(low, high)])).groupBy("v").count().collect())
    found = {}
    for rank, seen, a, b in zip(ranks, below, low, high):
        for value, count in inside:
            if a <= value <= b:
                seen += count
                if rank < seen:
                    found[rank] = value
                    break
    out = []
    for at in (p * (n - 1) for p in probs):
        lo, hi = math.floor(at), math.ceil(at)
        out.append(found[lo] if lo == hi else (hi - at) * found[lo] + (at - lo) * found[hi])
    return out


def iqr_outliers(view: DataFrame, column: str = "price_growth", k: float = 1.5,
                 approx_error: float | None = None) -> DataFrame:
    """Flags outside the interquartile fences of the whole panel (strict).

    With ``approx_error`` the quartiles come from Spark's quantile sketch with that relative
    rank error; otherwise they are exact.
    """
    if approx_error is None:
        q1, q3 = exact_quantiles(view, column, [0.25, 0.75])
    else:
        q1, q3 = view.where(F.col(column).isNotNull()).approxQuantile(
            column, [0.25, 0.75], approx_error) or (None, None)
    v = F.col(column)
    if q1 is None:
        flag = F.lit(False)
    else:
        iqr = q3 - q1
        flag = F.lit(False) if iqr == 0 else F.coalesce(
            (v < F.lit(q1 - k * iqr)) | (v > F.lit(q3 + k * iqr)), F.lit(False)
        )
    return view.select(
        "line_id", "period", v.alias("value"),
        F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
        flag.alias("is_outlier"),
    )


def zscore_outliers(view: DataFrame, column: str = "price_growth", k: float = 1.5) -> DataFrame:
    mean, sd = view.agg(F.avg(column), F.stddev_samp(column)).first()
    v = F.col(column)
    if sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
        flag = F.lit(False)
    else:
        flag = F.coalesce(F.abs(v - F.lit(mean)) / F.lit(sd) > F.lit(k), F.lit(False))
    return view.select("line_id", "period", v.alias("value"), flag.alias("is_outlier"))


def scatter_distance(points: DataFrame, x: str, y: str) -> DataFrame:
    """Adds ``distance`` from the median point, each axis scaled by its sample sd (0 or undefined -> 1).

    Points with a NULL or non-finite coordinate are dropped first. No task
    gathers all points: see :func:`exact_quantiles` for the medians.
    """
    kept = points.where(finite(x) & finite(y))
    sx, sy = kept.agg(F.stddev_samp(x), F.stddev_samp(y)).first()
    mx, my = exact_quantiles(kept, x, [0.5])[0], exact_quantiles(kept, y, [0.5])[0]

    def scale(s):
        return 1.0 if s is None or s == 0 or math.isnan(s) else float(s)

    if mx is None:
        return kept.withColumn("distance", F.lit(None).cast("double"))
    dx = (F.col(x) - F.lit(mx)) / F.lit(scale(sx))
    dy = (F.col(y) - F.lit(my)) / F.lit(scale(sy))
    return kept.withColumn("distance", F.sqrt(dx * dx + dy * dy))


def scatter_outliers(endpoint: DataFrame, n: int = 3) -> DataFrame:
    d = scatter_distance(endpoint, "quantity_growth", "price_growth")
    return ranked_top(d, [F.desc("distance"), F.asc("line_id")], n).select(
        "rank", "line_id", "industry_name", "quantity_growth", "price_growth", "distance"
    )


def flag_top_distances(d: DataFrame, n: int = 3) -> DataFrame:
    """Adds ``is_outlier`` for the n largest distances, ties to the smaller line_id."""
    ids = [r[0] for r in d.orderBy(F.desc("distance"), F.asc("line_id")).limit(n).select("line_id").collect()]
    return d.withColumn("is_outlier", F.col("line_id").isin(*ids) if ids else F.lit(False))


def clip_extremes(view: DataFrame, column: str = "qp_ratio", bound: float = 5.0) -> DataFrame:
    v = F.col(column)
    return view.where(finite(column)).select(
        "line_id", "period", v.alias("value"),
        F.greatest(F.least(v, F.lit(float(bound))), F.lit(-float(bound))).alias("clipped"),
        (F.abs(v) > F.lit(float(bound))).alias("is_clipped"),
    )
