"""Analysis profiles, tiers, windows and slices of the quarterly output panel.

All of these are filters and projections over the panel; Catalyst pushes the period
predicates below the joins. The profile's name list and line exclusions are literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Profiles and the lines each one removes: the trust-funds line leaves the second profile.
PROFILE_EXCLUDED_LINES = {"full": [], "excl_trust_funds": [59]}

# Names the analysis profile removes (whole names, any case).
DEFAULT_EXCLUDED_NAMES = [
    "government",
    "gross domestic product",
    "real estate",
    "rental and leasing services and lessors of intangible assets",
]

DEFAULT_WINDOW = ("2019-Q1", "2026-Q1")


def profile_line_exclusions(profile: str) -> list[int]:
    if profile not in PROFILE_EXCLUDED_LINES:
        raise ValueError(f"unknown profile {profile!r}")
    return list(PROFILE_EXCLUDED_LINES[profile])


def exclude_lines(df: DataFrame, line_ids: list[int], col: str = "line_id") -> DataFrame:
    return df.where(~F.col(col).isin(*line_ids)) if line_ids else df


def profile_panel(view: DataFrame, registry: DataFrame, profile: str = "excl_trust_funds",
                  start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1],
                  names: list[str] | None = None) -> DataFrame:
    """Rows of private lines in the window, named exclusions, plot levels and profile lines removed.

    Metadata and plot_level come from the registry. NULL names and NULL plot levels stay.
    """
    excluded = profile_line_exclusions(profile)
    names = DEFAULT_EXCLUDED_NAMES if names is None else names
    lowered = [n.lower() for n in names]
    reg = registry.select("line_id", "industry_name", "indent_level", "is_private", "plot_level")
    base = view.drop("industry_name", "indent_level", "is_private", "plot_level")
    p = base.join(reg, "line_id", "left")
    keep = (
        F.coalesce(F.col("is_private"), F.lit(False))
        & (F.col("period") >= start) & (F.col("period") <= end)
        & ~F.coalesce(F.lower("industry_name").isin(*lowered), F.lit(False))
        & ~F.coalesce(F.col("plot_level").isin("exclude", "aggregate"), F.lit(False))
    )
    p = exclude_lines(p.where(keep), excluded)
    return p.select(
        "line_id", "industry_name", "indent_level", "is_private", "plot_level", "period",
        "quantity_growth", "price_growth", "qp_ratio",
    )


def sector_names(registry: DataFrame, indent: int = 4) -> DataFrame:
    """Default sector list for these tables: names of registry lines at the sector indent."""
    return registry.where(F.col("indent_level") == indent).select(
        F.lower("industry_name").alias("sector_key")
    ).distinct()


def sector_split(panel: DataFrame, sectors: DataFrame | list[str],
                 indent_range: tuple[int, int] = (8, 12)) -> DataFrame:
    """Tier ``sector`` for listed names (any case), else ``subsector`` in the indent range.

    Rows in neither tier are dropped; rows are only filtered, never merged.
    """
    lo, hi = indent_range
    if isinstance(sectors, list):
        is_sector = F.coalesce(F.lower("industry_name").isin(*[s.lower() for s in sectors]), F.lit(False))
        tagged = panel.withColumn("_sector", is_sector)
    else:
        keys = sectors.select("sector_key").distinct().withColumn("_sector", F.lit(True))
        tagged = panel.join(keys, F.lower(panel["industry_name"]) == keys["sector_key"], "left").drop("sector_key")
        tagged = tagged.withColumn("_sector", F.coalesce("_sector", F.lit(False)))
    tier = F.when(F.col("_sector"), "sector").when(F.col("indent_level").between(lo, hi), "subsector")
    return tagged.withColumn("tier", tier).where(F.col("tier").isNotNull()).select(
        "line_id", "industry_name", "indent_level", "period",
        "quantity_growth", "price_growth", "qp_ratio", "tier",
    )


def industry_slice(view: DataFrame, names: list[str] | DataFrame, line_ids: list[int] | None = None,
                   start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1],
                   limit: int | None = None) -> DataFrame:
    """Exact-name slice within a window; rows without a name are chosen by line id.

    ``names`` is a list, or a table with an ``industry_name`` column matched by a semi join.
    """
    line_ids = line_ids or []
    window = (F.col("period") >= start) & (F.col("period") <= end)
    if isinstance(names, DataFrame):
        keys = names.select("industry_name").where(F.col("industry_name").isNotNull()).distinct()
        by_name = view.where(window).join(keys, "industry_name", "left_semi")
        s = by_name
        if line_ids:
            s = s.unionByName(view.where(window & F.col("industry_name").isNull() & F.col("line_id").isin(*line_ids)))
    else:
        chosen = F.col("industry_name").isin(*names) if names else F.lit(False)
        if line_ids:
            chosen = chosen | (F.col("industry_name").isNull() & F.col("line_id").isin(*line_ids))
        s = view.where(window & F.coalesce(chosen, F.lit(False)))
    s = s.select("line_id", "industry_name", "period", "quantity_growth", "price_growth", "qp_ratio")
    if limit is not None:
        s = s.orderBy("line_id", "period").limit(limit)
    return s


def available_periods(view: DataFrame, requested_end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """Distinct periods of the panel and the effective window end for a requested end.

    The effective end is the lesser of the requested end and the latest period of the whole
    panel; that one scalar is computed first and applied as a literal.
    """
    latest = view.agg(F.max("period")).first()[0]
    eff = requested_end if latest is None else min(requested_end, latest)
    return view.select("period").distinct().withColumn("effective_end", F.lit(eff))


def panel_industries(view: DataFrame) -> DataFrame:
    """One row per line: its dimension values at its earliest period and its row count."""
    return view.groupBy("line_id").agg(
        F.min_by(F.struct("industry_name", "indent_level", "is_private", "period"), F.col("period")).alias("f"),
        F.count(F.lit(1)).alias("n_periods"),
    ).select(
        "line_id", F.col("f.industry_name").alias("industry_name"), F.col("f.indent_level").alias("indent_level"),
        F.col("f.is_private").alias("is_private"), F.col("f.period").alias("first_period"), "n_periods",
    )
