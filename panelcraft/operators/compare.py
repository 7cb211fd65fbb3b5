"""Cross-source comparisons, event windows and the named analytical queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import normalized_code, quarter_label, quarter_ordinal
from panelcraft.operators.filters import DEFAULT_WINDOW


def compare_quarterly(view: DataFrame, labor_panel: DataFrame) -> DataFrame:
    """Output and labor growth per line and quarter (inner join)."""
    lab = labor_panel.select("line_id", "period", "employment_thousands_growth", "avg_hourly_earnings_growth")
    return view.join(lab, ["line_id", "period"]).select(
        "line_id", "period", "industry_name", "quantity_growth", "price_growth", "qp_ratio",
        "employment_thousands_growth", "avg_hourly_earnings_growth",
    )


def compare_endpoint(output_ep: DataFrame, labor_ep: DataFrame) -> DataFrame:
    lab = labor_ep.select("line_id", "employment_thousands_growth", "avg_hourly_earnings_growth")
    return output_ep.join(lab, "line_id").select(
        "line_id", "industry_name", "period_start", "period_end", "quantity_growth", "price_growth",
        "qp_ratio", "qp_sign_case", "employment_thousands_growth", "avg_hourly_earnings_growth",
    )


def compare_yearly(output_yr: DataFrame, labor_yr: DataFrame) -> DataFrame:
    lab = labor_yr.select("line_id", "year", "employment_thousands_growth", "avg_hourly_earnings_growth")
    return output_yr.join(lab, ["line_id", "year"]).select(
        "line_id", "year", "industry_name", "quantity_growth", "price_growth", "qp_ratio",
        "qp_sign_case", "employment_thousands_growth", "avg_hourly_earnings_growth",
    )


def joined_horizon_panel(output: DataFrame, labor: DataFrame) -> DataFrame:
    """Output and labor growth of the spans that both horizon panels have."""
    key = ["horizon", "line_id", "period_start", "period_end"]
    growth = labor.select(*key, "employment_thousands_growth", "avg_hourly_earnings_growth")
    return output.join(growth, key).select(
        "horizon", "line_id", "industry_name", "year", "period_start", "period_end", "quantity_growth", "price_growth",
        "qp_ratio", "qp_sign_case", "employment_thousands_growth", "avg_hourly_earnings_growth",
    )


def comparison_view(registry: DataFrame, view: DataFrame, labor_panel: DataFrame,
                    crosswalk: DataFrame) -> DataFrame:
    """Quarterly comparison of private registry lines that occur in the crosswalk."""
    mapped = crosswalk.select(F.col("bea_line_id").alias("line_id"))
    lines = (
        registry.where(F.coalesce(F.col("is_private"), F.lit(False)))
        .select("line_id", F.col("industry_name").alias("reg_name"))
        .join(mapped, "line_id", "left_semi")
    )
    lab = labor_panel.select("line_id", "period", "employment_thousands_growth", "avg_hourly_earnings_growth")
    j = view.select("line_id", "period", "quantity_growth", "price_growth").join(lines, "line_id").join(
        lab, ["line_id", "period"]
    )
    return j.select(
        F.col("line_id").alias("bea_line_id"), F.col("line_id").alias("bls_line_id"),
        F.col("reg_name").alias("industry_name"), "period", "quantity_growth", "price_growth",
        "employment_thousands_growth", "avg_hourly_earnings_growth",
    )


def crosswalk_coverage(registry: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per registry line: distinct normalised codes mapped to it and a 0/1 coverage flag."""
    codes = crosswalk.groupBy(F.col("bea_line_id").alias("line_id")).agg(
        F.count_distinct(normalized_code("ces_industry_code")).alias("n")
    )
    j = registry.select("line_id", "industry_name").join(codes, "line_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select(
        F.col("line_id").alias("bea_line_id"), F.col("industry_name").alias("bea_industry_name"),
        n.alias("ces_code_count"), F.when(n > 0, 1).otherwise(0).cast("int").alias("has_crosswalk"),
    )


def event_quarters(events: DataFrame, last_period: str) -> DataFrame:
    """(event, period) for every quarter inside each event window; open windows end at ``last_period``.

    Turning the interval test into an equi-join on ``period`` keeps the tagging a hash join
    however many events there are, instead of a nested loop.
    """
    s = quarter_ordinal("start_period")
    e = quarter_ordinal(F.coalesce(F.col("end_period"), F.lit(last_period)))
    ords = F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<int>"))
    return events.select("event", F.explode(ords).alias("o")).select(
        "event", quarter_label("o").alias("period")
    )


def tag_event_periods(rows: DataFrame, events: DataFrame, last_period: str | None = None) -> DataFrame:
    """Rows against event windows: one row per containing event, or once with event NULL."""
    if last_period is None:
        last_period = rows.agg(F.max("period")).first()[0] or "0000-Q1"
    eq = event_quarters(events, last_period)
    return rows.join(eq, "period", "left")


def event_period_summary(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Mean quantity and price growth per line within each named event window."""
    tagged = tag_event_periods(panel, events).where(F.col("event").isNotNull())
    return tagged.groupBy("line_id", "event").agg(
        F.max("industry_name").alias("industry_name"),
        F.count(F.lit(1)).alias("n_periods"),
        F.avg("quantity_growth").alias("avg_quantity_growth"),
        F.avg("price_growth").alias("avg_price_growth"),
    )


def mean_growth_points(panel: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One point per line: mean price and quantity growth over a horizon panel."""
    if names is not None:
        panel = panel.where(F.col("industry_name").isin(*names))
    return panel.groupBy("line_id").agg(
        F.max("industry_name").alias("industry_name"),
        F.max("horizon").alias("horizon"),
        F.avg("price_growth").alias("avg_price_growth"),
        F.avg("quantity_growth").alias("avg_quantity_growth"),
    )


def wage_price_spread(compared_ep: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Endpoint wage growth minus price growth per line, ascending; NULL spreads dropped."""
    if names is not None:
        compared_ep = compared_ep.where(F.col("industry_name").isin(*names))
    s = compared_ep.select(
        "line_id", "industry_name", "price_growth", "avg_hourly_earnings_growth",
        (F.col("avg_hourly_earnings_growth") - F.col("price_growth")).alias("spread"),
    )
    return s.where(F.col("spread").isNotNull()).orderBy("spread", "line_id")


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank (a top-k over n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_price_growth(view: DataFrame, year: int = 2022, n: int = 15) -> DataFrame:
    """Private industries with the highest mean quarterly price growth in one year."""
    rows = view.where(
        F.coalesce(F.col("is_private"), F.lit(False))
        & F.col("period").between(f"{year}-Q1", f"{year}-Q4")
        & F.col("price_growth").isNotNull()
    )
    g = rows.groupBy("industry_name").agg(
        F.avg("price_growth").alias("avg_price_growth"),
        F.avg("quantity_growth").alias("avg_quantity_growth"),
        F.avg("qp_ratio").alias("avg_qp_ratio"),
    )
    r = _ranked(g, [F.desc("avg_price_growth"), F.asc("industry_name")], n)
    return r.select("rank", "industry_name", "avg_price_growth", "avg_quantity_growth", "avg_qp_ratio")


def industry_pair_history(view: DataFrame, names: list[str]) -> DataFrame:
    return view.where(F.col("industry_name").isin(*names)).select(
        "line_id", "industry_name", "period", "quantity_growth", "price_growth", "qp_ratio"
    ).orderBy("industry_name", "period")


def stagflation_quarters(view: DataFrame) -> DataFrame:
    """Private line-quarters with rising prices and falling real output, by gap descending."""
    rows = view.where(
        F.coalesce(F.col("is_private"), F.lit(False))
        & (F.col("price_growth") > 0) & (F.col("quantity_growth") < 0)
    )
    return rows.select(
        "line_id", "industry_name", "period", "price_growth", "quantity_growth",
        (F.col("price_growth") - F.col("quantity_growth")).alias("gap"),
    ).orderBy(F.desc("gap"), "line_id", "period")


def wage_vs_employment(labor_panel: DataFrame, registry: DataFrame, year: int = 2022) -> DataFrame:
    rows = labor_panel.where(
        F.col("period").startswith(str(year))
        & F.col("employment_thousands_growth").isNotNull()
        & F.col("avg_hourly_earnings_growth").isNotNull()
    )
    return rows.join(registry.select("line_id", "industry_name"), "line_id").select(
        "line_id", "industry_name", "period", "employment_thousands_growth", "avg_hourly_earnings_growth"
    ).orderBy("industry_name", "period")


def price_wage_acceleration(comparison: DataFrame, year: int = 2022, threshold: float = 0.02) -> DataFrame:
    rows = comparison.where(
        F.col("period").between(f"{year}-Q1", f"{year}-Q4")
        & (F.col("price_growth") > threshold)
        & (F.col("avg_hourly_earnings_growth") > threshold)
    )
    return rows.select(
        "bea_line_id", "industry_name", "period", "price_growth", "avg_hourly_earnings_growth",
        "quantity_growth", "employment_thousands_growth",
    ).orderBy(F.desc(F.col("price_growth") + F.col("avg_hourly_earnings_growth")), "bea_line_id", "period")


def top_inflation(view: DataFrame, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1],
                  exclude_ids: tuple[int, ...] = (1, 2, 59), n: int = 5) -> DataFrame:
    rows = view.where(
        F.coalesce(F.col("is_private"), F.lit(False))
        & ~F.col("line_id").isin(*exclude_ids)
        & F.col("period").between(start, end)
        & F.col("price_growth").isNotNull()
    )
    g = rows.groupBy("industry_name").agg(F.avg("price_growth").alias("avg_price_growth"))
    return _ranked(g, [F.desc("avg_price_growth"), F.asc("industry_name")], n).select(
        "rank", "industry_name", "avg_price_growth"
    )
