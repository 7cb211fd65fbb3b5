"""One job per report: each takes a session and a folder of input tables, returns a DataFrame.

Defaults follow the analysis settings: window 2019-Q1..2026-Q1, profile excl_trust_funds
(the trust-funds line removed), regime thresholds 0.005, forecasts through 2027-Q1.
Jobs that write (stores, snapshots, exports, streams) write under the session's shared
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from functools import reduce
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import (
    audit, compare, dimensions, filters, forecast, growth, hierarchy, labor, ranking, segments, store, timeline,
)
from panelcraft.operators.filters import DEFAULT_WINDOW
from panelcraft.plans.incremental import incremental_refresh
from panelcraft.plans.panels import Panels
from panelcraft.plans.views import panel_sql
from panelcraft.schemas import ENDPOINT_PANEL, INDUSTRIES, MANIFEST
from panelcraft.sources import mapping_docs, responses, sheets, snapshots
from panelcraft.sources.tables import (
    fresh_location,
    latest_location,
    mark_complete,
    path_exists,
    read_table,
    stored_name,
    work_root,
)
from panelcraft.streaming import landing

START, END = DEFAULT_WINDOW
TRAIN_END = END
THROUGH = "2027-Q1"
PROFILES = ["full", "excl_trust_funds"]
HORIZONS = ("quarterly", "yearly_q1", "endpoint")

# ---- sources and stores ----------------------------------------------------------------


def load_index_responses(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return p.landed_levels


def load_series_responses(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).landed_series


def merge_index_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merged level store written to a new folder; error envelopes quarantined beside it."""
    p = Panels(spark, folder)
    path = fresh_location(spark, "index_levels")
    store.write_table(responses.index_response_errors(p.table("index_responses")), f"{path}/_quarantine")
    store.write_table(p.levels, f"{path}/levels")
    return spark.read.parquet(f"{path}/levels")


def merge_series_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merged raw series cache written to a new folder; failed responses quarantined beside it."""
    p = Panels(spark, folder)
    path = fresh_location(spark, "series_cache")
    store.write_table(responses.series_response_errors(p.table("series_responses")), f"{path}/_quarantine")
    store.write_table(p.series, f"{path}/points")
    return spark.read.parquet(f"{path}/points")


def quarantined_index_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed index responses that are error envelopes, with their error code and description."""
    return responses.index_response_errors(read_table(spark, folder, "index_responses"))


def quarantined_series_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed series responses whose status is not a success, with their messages."""
    return responses.series_response_errors(read_table(spark, folder, "series_responses"))


def unmatched_index_names(spark: SparkSession, folder: str) -> DataFrame:
    """Industry names in landed index records that match no registry line, with record counts."""
    p = Panels(spark, folder)
    return responses.unmatched_index_names(p.table("index_responses"), p.registry)


def load_quarterly_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.load_quarterly_sheets(read_table(spark, folder, "sheet_files"))


def load_monthly_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.load_monthly_sheets(read_table(spark, folder, "sheet_files"))


def extract_mapping_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    return mapping_docs.extract_mapping_paragraphs(read_table(spark, folder, "mapping_docs"))


def extract_code_mappings(spark: SparkSession, folder: str) -> DataFrame:
    paras = mapping_docs.extract_mapping_paragraphs(read_table(spark, folder, "mapping_docs"))
    return mapping_docs.extract_code_mappings(paras)


def rebuild_crosswalk(spark: SparkSession, folder: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rebuilt crosswalk; replaces the stored crosswalk and writes the unmatched-label report."""
    pairs = extract_code_mappings(spark, folder)
    registry = read_table(spark, folder, "industry_lines")
    xw = dimensions.rebuild_crosswalk(pairs, registry, aliases)
    root = fresh_location(spark, stored_name("crosswalk", folder))
    store.write_table(xw, f"{root}/line_codes")
    store.write_table(dimensions.unmatched_labels(pairs, registry, aliases), f"{root}/unmatched_labels")
    mark_complete(spark, root)
    return spark.read.parquet(f"{root}/line_codes")


def unmatched_crosswalk_labels(spark: SparkSession, folder: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Label keys of the mapping documents that match no registry line, with their codes."""
    pairs = extract_code_mappings(spark, folder)
    return dimensions.unmatched_labels(pairs, read_table(spark, folder, "industry_lines"), aliases)


def expand_series_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).series_ids


def industry_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.industry_dimension(read_table(spark, folder, "sheet_files"))


def classify_levels(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.classify_levels(read_table(spark, folder, "industry_lines"))


def industries_by_source(spark: SparkSession, folder: str) -> DataFrame:
    found = sheets.industry_dimension(read_table(spark, folder, "sheet_files"))
    return dimensions.industries_by_source(found, read_table(spark, folder, "industry_lines"))


def conform_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry conformed to the stored dimension schema, fully overwriting the stored table."""
    path = fresh_location(spark, "dimensions/industries")
    return store.replace_dimension(spark, read_table(spark, folder, "industry_lines"), path, INDUSTRIES)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    names = ["industry_lines", "line_codes", "index_history", "series_history"]
    return audit.constraint_violations({n: read_table(spark, folder, n) for n in names})


# ---- output panels ---------------------------------------------------------------------


def index_growth_observations(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).observations


def growth_view(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).view


def sign_cases(spark: SparkSession, folder: str) -> DataFrame:
    return growth.sign_cases(Panels(spark, folder).view)


def endpoint_growth(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return Panels(spark, folder).endpoint(start, end)


def yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).yearly


def horizon_panel(spark: SparkSession, folder: str, profile: str = "excl_trust_funds",
                  start: str = START, end: str = END, horizon: str | None = None) -> DataFrame:
    """One horizon, or all three stacked (the key includes the horizon) when none is named."""
    return _output_horizons(Panels(spark, folder), profile, start, end, horizon)


def _output_horizons(p: Panels, profile: str, start: str, end: str, horizon: str | None) -> DataFrame:
    p.keep("levels")  # read for the latest quarter and again for each horizon
    return reduce(DataFrame.unionByName, [p.horizon(profile, start, end, h) for h in ([horizon] if horizon else HORIZONS)])


def sector_breakdown(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Which industries drive a parent industry's inflation between two quarters."""
    p = Panels(spark, folder)
    return hierarchy.sector_breakdown(p.endpoint(start, end), p.registry)


def profile_panel(spark: SparkSession, folder: str, profile: str = "excl_trust_funds",
                  start: str = START, end: str = END) -> DataFrame:
    return Panels(spark, folder).profile(profile, start, end)


def sector_split(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return filters.sector_split(p.profile(), filters.sector_names(p.registry))


def industry_slice(spark: SparkSession, folder: str, names: list[str] | None = None,
                   line_ids: list[int] | None = None, start: str = START, end: str = END,
                   limit: int | None = None) -> DataFrame:
    """Slice to named industries; without names, the sector-indent industries of the registry."""
    p = Panels(spark, folder)
    if names is None:
        names = p.registry.where(F.col("indent_level") == 4).select("industry_name")
    return filters.industry_slice(p.view, names, line_ids, start, end, limit)


def available_periods(spark: SparkSession, folder: str, requested_end: str = END) -> DataFrame:
    return filters.available_periods(Panels(spark, folder).view, requested_end)


def panel_industries(spark: SparkSession, folder: str) -> DataFrame:
    return filters.panel_industries(Panels(spark, folder).view)


# ---- labor panels ----------------------------------------------------------------------


def labor_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).rollup


def build_labor_panel(spark: SparkSession, folder: str, rebuilt_crosswalk: bool = False) -> DataFrame:
    """Quarterly labor panel; writes monthly observations, the panel and the labor dimension.

    ``rebuilt_crosswalk`` takes the codes that :func:`rebuild_crosswalk` last stored.
    """
    p = Panels(spark, folder, rebuilt_crosswalk)
    root = fresh_location(spark, "labor")
    monthly = store.write_and_read(spark, p.rollup, "labor_monthly", sort_within=["line_id", "period_month"])
    panel = labor.quarterly_labor_panel(monthly)
    store.write_table(panel, f"{root}/quarterly", sort_within=["line_id", "period"])
    dim = labor.labor_lines(monthly, p.registry).withColumn("source", F.lit("BLS"))
    store.write_table(store.conform_dimension(dim), f"{root}/industries")
    return spark.read.schema(panel.schema).parquet(f"{root}/quarterly")


def labor_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Labor-side industry dimension: registry rows of the lines that have labor data."""
    p = Panels(spark, folder)
    return labor.labor_lines(p.rollup, p.registry)


def monthly_view(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return labor.monthly_view(p.rollup, p.registry)


def labor_endpoint_growth(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return Panels(spark, folder).labor_endpoint(start, end)


def labor_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return Panels(spark, folder).labor_yearly


def labor_horizon_panel(spark: SparkSession, folder: str, profile: str = "excl_trust_funds",
                        start: str = START, end: str = END, horizon: str | None = None) -> DataFrame:
    """The labor side of :func:`horizon_panel`: one horizon, or all three stacked."""
    return _labor_horizons(Panels(spark, folder), profile, start, end, horizon)


def _labor_horizons(p: Panels, profile: str, start: str, end: str, horizon: str | None) -> DataFrame:
    excluded = filters.profile_line_exclusions(profile)
    # The latest quarter of the output panel and the labor panel do not need each other.
    with ThreadPoolExecutor(max_workers=1) as pool:
        latest = pool.submit(lambda: p.latest_period)
        if horizon is None:
            p.keep("labor")  # each horizon reads it
        latest.result()
    return reduce(DataFrame.unionByName, [labor.labor_horizon_panel(p.labor, p.registry, excluded, start, end, p.latest_period, h)
                                          for h in ([horizon] if horizon else HORIZONS)])


def joined_horizon_panel(spark: SparkSession, folder: str, profile: str = "excl_trust_funds",
                         start: str = START, end: str = END, horizon: str | None = None) -> DataFrame:
    """Output growth beside labor growth over the same spans."""
    p, chosen = Panels(spark, folder), (profile, start, end, horizon)
    return compare.joined_horizon_panel(_output_horizons(p, *chosen), _labor_horizons(p, *chosen))


def common_history_start(spark: SparkSession, folder: str, end: str = END) -> DataFrame:
    """From which quarter on each industry has unbroken output, employment and wage data."""
    p = Panels(spark, folder)
    return timeline.common_history_start(p.levels, p.labor, p.registry, end)


def inflation_episodes(spark: SparkSession, folder: str, threshold: float = 0.005, start: str = START, end: str = END) -> DataFrame:
    """Each industry's stretches of rising prices, and whether output, jobs and wages rose with them."""
    p = Panels(spark, folder)
    return timeline.inflation_episodes(p.view, p.labor, threshold, start, end)


def productivity_panel(spark: SparkSession, folder: str, base: str = START) -> DataFrame:
    """Output per worker, real pay and labor cost, to see whether wages or margins drive prices."""
    p = Panels(spark, folder)
    return timeline.productivity_panel(p.levels, p.labor, p.registry, base)


def growth_lead_lag(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Whether wages follow prices and jobs follow output, and after how many quarters."""
    p = Panels(spark, folder)
    return timeline.growth_lead_lag(p.view, p.labor, start, end)


def wage_vs_employment(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    p = Panels(spark, folder)
    return compare.wage_vs_employment(p.labor, p.registry, year)


# ---- comparisons -----------------------------------------------------------------------


def compare_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return compare.compare_quarterly(p.view, p.labor)


def compare_endpoint(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    p = Panels(spark, folder)
    return compare.compare_endpoint(p.endpoint(start, end), p.labor_endpoint(start, end))


def compare_yearly(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return compare.compare_yearly(p.yearly, p.labor_yearly)


def comparison_view(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return compare.comparison_view(p.registry, p.view, p.labor, p.crosswalk)


def crosswalk_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return compare.crosswalk_coverage(read_table(spark, folder, "industry_lines"), read_table(spark, folder, "line_codes"))


def tag_event_periods(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    t = compare.tag_event_periods(p.view, p.table("event_periods"))
    return t.select("line_id", "period", "event", "quantity_growth", "price_growth")


def event_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return compare.event_period_summary(p.profile("excl_trust_funds", START, END), p.table("event_periods"))


def mean_growth_points(spark: SparkSession, folder: str, horizon: str = "quarterly",
                       names: list[str] | None = None) -> DataFrame:
    p = Panels(spark, folder)
    return compare.mean_growth_points(p.horizon("excl_trust_funds", START, END, horizon), names)


def sector_scatter_points(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    p = Panels(spark, folder)
    tiers = filters.sector_split(p.profile(), filters.sector_names(p.registry)).where(F.col("tier") == "sector")
    pts = tiers.groupBy("line_id").agg(
        F.max("industry_name").alias("industry_name"),
        F.avg("quantity_growth").alias("avg_quantity_growth"),
        F.avg("price_growth").alias("avg_price_growth"),
    )
    pts = store.write_and_read(spark, pts, "scatter/sector_points")
    d = ranking.scatter_distance(pts, "avg_quantity_growth", "avg_price_growth")
    return ranking.flag_top_distances(d, n).select(
        "line_id", "industry_name", "avg_quantity_growth", "avg_price_growth", "distance", "is_outlier"
    )


def wage_price_spread(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    return compare.wage_price_spread(compare_endpoint(spark, folder), names)


def top_price_growth(spark: SparkSession, folder: str, year: int = 2022, n: int = 15) -> DataFrame:
    return compare.top_price_growth(Panels(spark, folder).view, year, n)


def industry_pair_history(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """History of named industries; without names, the first two sector-indent registry lines."""
    p = Panels(spark, folder)
    if names is None:
        names = [r[0] for r in p.registry.where(F.col("indent_level") == 4)
                 .orderBy("line_id").select("industry_name").limit(2).collect()]
    return compare.industry_pair_history(p.view, names)


def stagflation_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return compare.stagflation_quarters(Panels(spark, folder).view)


def price_wage_acceleration(spark: SparkSession, folder: str, year: int = 2022, threshold: float = 0.02) -> DataFrame:
    return compare.price_wage_acceleration(comparison_view(spark, folder), year, threshold)


def top_inflation(spark: SparkSession, folder: str) -> DataFrame:
    return compare.top_inflation(Panels(spark, folder).view)


# ---- rankings and outliers -------------------------------------------------------------


def top_bottom_ratio(spark: SparkSession, folder: str, n: int = 5, names: list[str] | None = None) -> DataFrame:
    return ranking.top_bottom_ratio(Panels(spark, folder).endpoint(), n, names)


def latest_year_ranking(spark: SparkSession, folder: str, n: int = 5, names: list[str] | None = None) -> DataFrame:
    return ranking.latest_year_ranking(Panels(spark, folder).yearly, n, names)


def average_ratio_ranking(spark: SparkSession, folder: str, n: int = 5, names: list[str] | None = None) -> DataFrame:
    return ranking.average_ratio_ranking(Panels(spark, folder).profile(), n, names)


def most_volatile(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ranking.most_volatile(Panels(spark, folder).view, "qp_ratio", n)


def rank_by_metric(spark: SparkSession, folder: str, names: list[str] | None = None,
                   metrics: tuple[str, ...] = ("price_growth", "avg_hourly_earnings_growth"),
                   order: str = "value") -> DataFrame:
    """Listed industries ordered by a metric pair; without names, every registry name."""
    p = Panels(spark, folder)
    listed = p.registry.select("industry_name") if names is None else names
    compared = store.write_and_read(spark, compare_endpoint(spark, folder), "rank_by_metric/compared")
    return ranking.rank_by_metric(compared, listed, metrics, order)


def series_peaks(spark: SparkSession, folder: str, column: str = "price_growth", n: int = 2) -> DataFrame:
    return ranking.series_peaks(Panels(spark, folder).view, column, n)


def iqr_outliers(spark: SparkSession, folder: str, column: str = "price_growth", k: float = 1.5) -> DataFrame:
    return ranking.iqr_outliers(Panels(spark, folder).view, column, k)


def iqr_outliers_approx(spark: SparkSession, folder: str, column: str = "price_growth", k: float = 1.5) -> DataFrame:
    return ranking.iqr_outliers(Panels(spark, folder).view, column, k, approx_error=0.0005)


def zscore_outliers(spark: SparkSession, folder: str, column: str = "price_growth", k: float = 1.5) -> DataFrame:
    return ranking.zscore_outliers(Panels(spark, folder).view, column, k)


def scatter_outliers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    points = store.write_and_read(spark, Panels(spark, folder).endpoint(), "scatter/endpoint_points")
    return ranking.scatter_outliers(points, n)


def clip_extremes(spark: SparkSession, folder: str, column: str = "qp_ratio", bound: float = 5.0) -> DataFrame:
    return ranking.clip_extremes(Panels(spark, folder).view, column, bound)


# ---- segmentation ----------------------------------------------------------------------


def industry_features(spark: SparkSession, folder: str, profile: str = "excl_trust_funds") -> DataFrame:
    return Panels(spark, folder).features(profile)


def growth_regime(spark: SparkSession, folder: str, p_min: float = 0.005, q_min: float = 0.005) -> DataFrame:
    return segments.growth_regime(Panels(spark, folder).features(), p_min, q_min)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return segments.standardize_features(Panels(spark, folder).stored_features())


def cluster_industries(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cluster_industries(segments.standardize_features(Panels(spark, folder).stored_features()))


def _regime_points(p: Panels) -> DataFrame:
    feats = p.stored_features()
    z = segments.standardize_features(feats)
    return segments.join_lines(z, segments.growth_regime(feats).select(*segments.KEY, "growth_regime"), segments.KEY)


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the regime grouping on the standardized features (exact)."""
    pts = _regime_points(Panels(spark, folder))
    return segments.silhouette(pts, "growth_regime", segments.Z_FEATURES)


def silhouette_sampled(spark: SparkSession, folder: str, cap: int = 10_000, seed: int = 42) -> DataFrame:
    """As :func:`silhouette`, estimated from a seeded sample of about ``cap`` points above the cap."""
    pts = _regime_points(Panels(spark, folder))
    return segments.silhouette(pts, "growth_regime", segments.Z_FEATURES, sample_cap=cap, seed=seed)


def cluster_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Legend of the grouping by growth regime (cluster = rank of the regime among regimes)."""
    feats = Panels(spark, folder).stored_features()
    reg = segments.growth_regime(feats)
    names = sorted(r[0] for r in reg.select("growth_regime").distinct().collect())
    ids = F.array_position(F.array(*[F.lit(x) for x in names]), F.col("growth_regime")) - 1
    clusters = reg.select(*segments.KEY, ids.cast("int").alias("cluster_id"))
    return segments.cluster_legend(feats, clusters)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return segments.stratified_split(segments.growth_regime(Panels(spark, folder).stored_features()))


def _forest(p: Panels, profile: str = "excl_trust_funds"):
    feats = p.stored_features(profile)
    z = segments.standardize_features(feats)
    split = segments.stratified_split(segments.growth_regime(feats))
    return segments.classify_regimes(z, split)


def classify_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Forest predictions for the held-out industries; importances written beside the report."""
    pred, imp = _forest(Panels(spark, folder))
    store.write_table(imp, fresh_location(spark, "models/excl_trust_funds/importances"))
    return pred


def _standin_predictions(p: Panels) -> DataFrame:
    feats = p.stored_features()
    return feats.select(
        *segments.KEY,
        segments.regime_expr(0.005, 0.005).alias("actual"),
        segments.regime_expr(0.01, 0.01).alias("predicted"),
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return segments.classification_report(_standin_predictions(Panels(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    labels = segments.growth_regime(p.stored_features()).select("growth_regime")
    return segments.confusion_matrix(_standin_predictions(p), labels)


def _profile_model(p: Panels, profile: str):
    feats = p.stored_features(profile)
    rows, clusters, k = segments.labelled_lines(feats)
    return feats, rows, clusters, k


def model_summary(spark: SparkSession, folder: str, silhouette_cap: int | None = None) -> DataFrame:
    """Totals per profile; the full evaluation report is written per profile beside it.

    The silhouette scores every line; ``silhouette_cap`` scores about that many of them.
    """
    p = Panels(spark, folder)

    def one(profile: str) -> DataFrame:
        root = fresh_location(spark, f"models/{profile}")
        feats, rows, clusters, k = _profile_model(p, profile)
        rows = rows.persist()
        n = feats.count()
        base = spark.createDataFrame([(profile, "lines", None, n), (profile, "clusters", None, k)],
                                     "profile string, kind string, label string, n bigint")
        regimes = rows.groupBy("growth_regime").count().select(
            F.lit(profile).alias("profile"), F.lit("regime").alias("kind"),
            F.col("growth_regime").alias("label"), F.col("count").alias("n"))
        cl = rows.groupBy("cluster_id").count().select(
            F.lit(profile).alias("profile"), F.lit("cluster").alias("kind"),
            F.col("cluster_id").cast("string").alias("label"), F.col("count").alias("n"))
        summary = base.unionByName(regimes).unionByName(cl)
        _write_model_report(root, feats, rows, summary, silhouette_cap)
        rows.unpersist()
        return spark.read.schema(summary.schema).parquet(f"{root}/summary")

    for profile in PROFILES:
        p.stored_features(profile)
    # The two profiles' model runs are independent and run side by side.
    with ThreadPoolExecutor(max_workers=len(PROFILES)) as pool:
        parts = list(pool.map(one, PROFILES))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _write_model_report(root: str, feats: DataFrame, rows: DataFrame, summary: DataFrame,
                        silhouette_cap: int | None) -> None:
    """One report folder per profile and run: summary, silhouette, forest evaluation, importances."""
    z = segments.standardize_features(feats)
    pts = segments.join_lines(z, rows.select(*segments.KEY, "cluster_id"), segments.KEY)
    sil = segments.silhouette(pts, "cluster_id", segments.Z_FEATURES, sample_cap=silhouette_cap)
    store.write_table(summary, f"{root}/summary")
    store.write_table(sil, f"{root}/silhouette")
    split = segments.stratified_split(segments.growth_regime(feats))
    pred, imp = segments.classify_regimes(z, split)
    pred = pred.persist()
    store.write_table(segments.classification_report(pred), f"{root}/classification_report")
    labels = segments.growth_regime(feats).select("growth_regime")
    store.write_table(segments.confusion_matrix(pred, labels), f"{root}/confusion_matrix")
    store.write_table(imp, f"{root}/importances")
    pred.unpersist()


def industry_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels per profile and line; fully replaces the stored label table."""
    p = Panels(spark, folder)

    def one(profile: str) -> DataFrame:
        _, rows, _, _ = _profile_model(p, profile)
        return rows.select(
            F.lit("BEA").alias("source"), F.lit(profile).alias("profile"), "line_id",
            "growth_regime", "cluster_id", "cluster_label",
        )

    for profile in PROFILES:
        p.stored_features(profile)
    with ThreadPoolExecutor(max_workers=len(PROFILES)) as pool:
        parts = list(pool.map(one, PROFILES))
    labels = parts[0].unionByName(parts[1])
    path = fresh_location(spark, stored_name("industry_labels", folder))
    store.write_table(labels, path)
    return spark.read.parquet(path)


# ---- forecasts -------------------------------------------------------------------------


def training_window(spark: SparkSession, folder: str, value_col: str = "price_growth",
                    train_end: str = TRAIN_END) -> DataFrame:
    return forecast.training_window(Panels(spark, folder).yearly_history(), value_col, train_end)


def future_periods(spark: SparkSession, folder: str, through: str = THROUGH, frequency: str = "annual") -> DataFrame:
    return forecast.future_periods(training_window(spark, folder), through, frequency)


def ar1_forecast(spark: SparkSession, folder: str) -> DataFrame:
    train = training_window(spark, folder)
    return forecast.ar1_forecast(train, forecast.future_periods(train, THROUGH))


def _stored_window(spark: SparkSession, train: DataFrame) -> DataFrame:
    """The training window written once: the per-series fits and their step table both read it."""
    return store.write_and_read(spark, train, "forecast/training_window")


def sarima_forecast(spark: SparkSession, folder: str, order=(1, 0, 1), seasonal=(0, 0, 0, 0)) -> DataFrame:
    train = _stored_window(spark, training_window(spark, folder))
    return forecast.sarima_forecast(train, forecast.future_periods(train, THROUGH), order, seasonal)


def _labor_history(p: Panels, value_col: str) -> DataFrame:
    y = p.labor_yearly.where((F.col("period_start") >= START) & (F.col("period_end") <= END))
    y = filters.exclude_lines(y, filters.profile_line_exclusions("excl_trust_funds"))
    return y.withColumn("period", F.col("period_end"))


def forecast_panel(spark: SparkSession, folder: str, value_col: str = "price_growth",
                   names: list[str] | None = None, order=(1, 0, 1)) -> DataFrame:
    """History and forecast rows for price, quantity, wage or employment growth."""
    p = Panels(spark, folder)
    if value_col in ("price_growth", "quantity_growth"):
        hist = p.yearly_history()
    else:
        hist = _labor_history(p, value_col)
    if names is not None:
        hist = hist.where(F.col("industry_name").isin(*names))
    train = _stored_window(spark, forecast.training_window(hist, value_col, TRAIN_END))
    futures = forecast.future_periods(train, THROUGH)
    fc = forecast.sarima_forecast(train, futures, order)
    return forecast.forecast_panel(train, fc, futures)


def forecast_backtest(spark: SparkSession, folder: str, value_col: str = "price_growth") -> DataFrame:
    """The yearly forecasts tested against every known year with enough history."""
    yearly = Panels(spark, folder).yearly.select("line_id", "industry_name", F.col("period_end").alias("period"), F.col(value_col).alias("value"))
    return forecast.backtest(store.write_and_read(spark, yearly.where(F.col("value").isNotNull()), "forecast/yearly_history"))


def quarterly_forecast(spark: SparkSession, folder: str, value_col: str = "price_growth",
                       start: str = START, end: str = END, through: str = THROUGH) -> DataFrame:
    """Quarterly growth history and forecast of every industry but the trust funds."""
    view = filters.exclude_lines(Panels(spark, folder).view, filters.profile_line_exclusions("excl_trust_funds"))
    rows = view.where(F.col("period").between(start, end) & F.col(value_col).isNotNull()).select(
        "line_id", "industry_name", "period", F.col(value_col).alias("value"))
    return forecast.quarterly_forecast(store.write_and_read(spark, rows, "forecast/quarterly_history"), end, through)


def shock_scenarios(spark: SparkSession, folder: str, target: str | None = None, custom_pp: float = 0.0) -> DataFrame:
    train = training_window(spark, folder)
    fc = forecast.ar1_forecast(train, forecast.future_periods(train, THROUGH))
    panel = train.select(
        "industry_name", "period", F.lit(False).alias("is_forecast"), F.lit(None).cast("double").alias("forecast")
    ).unionByName(fc.select("industry_name", "period", F.lit(True).alias("is_forecast"), "forecast"))
    return forecast.shock_scenarios(panel, target, custom_pp)


# ---- audits ----------------------------------------------------------------------------


def missing_series(spark: SparkSession, folder: str) -> DataFrame:
    p = Panels(spark, folder)
    return audit.missing_series(p.series_ids, p.series)


def series_coverage(spark: SparkSession, folder: str, start_year: int = 2014, end_year: int = 2026) -> DataFrame:
    p = Panels(spark, folder)
    return audit.series_coverage(p.series_ids, p.table("series_history"), start_year, end_year)


def reconcile_labor(spark: SparkSession, folder: str, years: tuple[int, int] = (2022, 2025),
                    tol: float = 0.05) -> DataFrame:
    """Labor growth from the series against growth from the legacy monthly exports."""
    p = Panels(spark, folder)
    metrics = ["employment_thousands_growth", "avg_hourly_earnings_growth"]
    sheet = audit.first_per_key(sheets.load_monthly_sheets(p.table("sheet_files"), with_position=True),
                                ["line_id", "period_month", "metric"])
    side_b = labor.quarterly_labor_panel(sheet)
    lo, hi = years

    def long(panel):
        w = panel.where(F.col("year").between(lo, hi))
        return w.unpivot(["line_id", "period"], metrics, "metric", "value")

    miss = audit.missing_series(p.series_ids, p.series).select("missing").first()[0]
    return audit.agreement_report(long(p.labor), long(side_b), ["line_id", "period"], metrics, tol,
                                  all_within=False, min_share=0.85, abs_limit=10.0,
                                  total_pairs=True, extra_pass=F.lit(miss == 0))


def validate_index_growth(spark: SparkSession, folder: str, start: str = "2019-Q2", end: str = "2025-Q4",
                          tol: float = 1e-4) -> DataFrame:
    """Stored output growth against growth recomputed from the wide quarterly exports."""
    p = Panels(spark, folder)
    levels_b = audit.first_per_key(sheets.load_quarterly_sheets(p.table("sheet_files"), with_position=True),
                                   ["line_id", "period", "metric"])
    side_b = growth.index_growth_observations(levels_b)

    def rows(obs):
        return obs.where(F.col("metric").isin(*growth.GROWTH_METRICS) & F.col("period").between(start, end))

    report = audit.agreement_report(rows(p.observations), rows(side_b), ["line_id", "period"],
                                    growth.GROWTH_METRICS, tol, all_within=True)
    path = fresh_location(spark, "audits/validate_index_growth")
    store.write_table(report, path)
    return spark.read.parquet(path)


# ---- snapshots and exports -------------------------------------------------------------


def _snapshot_datasets(p: Panels, profile: str, start: str, end: str) -> dict[str, Callable[[], DataFrame]]:
    """Dataset name -> a function building it; only the datasets asked for are planned."""
    excluded = filters.profile_line_exclusions(profile)

    def f(df):
        return filters.exclude_lines(df, excluded)

    in_window = (F.col("period") >= start) & (F.col("period") <= end)
    span = (F.col("period_start") >= start) & (F.col("period_end") <= end)

    def view():
        return f(p.view.where(in_window))

    def lab():
        return f(p.labor.where(in_window)).join(p.registry.select("line_id", "industry_name"), "line_id", "left")

    return {
        "bea_observations": lambda: f(p.observations.where(in_window)),
        "bea_growth_quarterly": view,
        "bea_growth_endpoint": lambda: f(p.endpoint(start, end)),
        "bea_growth_yearly": lambda: f(p.yearly.where(span)),
        "bls_quarterly": lambda: f(p.labor.where(in_window)),
        "bls_growth_endpoint": lambda: f(p.labor_endpoint(start, end)),
        "bls_growth_yearly": lambda: f(p.labor_yearly.where(span)),
        "bea_pivot_price_growth": lambda: snapshots.period_pivot(view(), "price_growth"),
        "bea_pivot_quantity_growth": lambda: snapshots.period_pivot(view(), "quantity_growth"),
        "bea_pivot_qp_ratio": lambda: snapshots.period_pivot(view(), "qp_ratio"),
        "bls_pivot_employment_growth": lambda: snapshots.period_pivot(lab(), "employment_thousands_growth"),
        "bls_pivot_wage_growth": lambda: snapshots.period_pivot(lab(), "avg_hourly_earnings_growth"),
    }


def export_panels(spark: SparkSession, p: Panels, root: str, start: str = START, end: str = END,
                  profiles: list[str] | None = None) -> DataFrame:
    """Write every snapshot dataset per profile under ``root`` and return the manifest rows."""
    profiles = PROFILES if profiles is None else profiles
    exported_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # The lazy panels are planned once here, so the writers below only read them.
    for panel in (p.view, p.observations, p.labor, p.yearly, p.labor_yearly):
        panel.columns
    widest = min(profiles, key=lambda profile: len(filters.profile_line_exclusions(profile)), default=None)

    def write(name: str) -> list[tuple]:
        counts = {}
        # Growth and pivots are derived once, for the profile with the most lines; one that leaves out
        # more lines takes its rows from what was written.
        for profile in sorted(profiles, key=lambda profile: profile != widest):
            excluded = filters.profile_line_exclusions(profile)
            if profile != widest and set(filters.profile_line_exclusions(widest)) <= set(excluded):
                df = snapshots.without_lines(spark.read.parquet(f"{root}/{widest}/{name}"), excluded, "_pivot_" in name)
            else:
                df = _snapshot_datasets(p, profile, start, end)[name]()
            counts[profile] = snapshots.write_snapshot(df, root, profile, name)
        return [(profile, name, counts[profile], start, end, filters.profile_line_exclusions(profile), exported_at)
                for profile in profiles]

    # The datasets are independent reads of the same staged panels: their jobs are submitted
    # together and Spark runs them side by side instead of one small job after another.
    names = list(_snapshot_datasets(p, widest, start, end)) if profiles else []
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = [row for written in pool.map(write, names) for row in written]
    manifest = spark.createDataFrame(rows, MANIFEST)
    manifest.coalesce(1).write.json(f"{root}/_manifest")
    mark_complete(spark, root)
    return manifest


def _staged(spark: SparkSession, folder: str) -> Panels:
    from panelcraft.plans.refresh import stage_panels

    return stage_panels(spark, Panels(spark, folder), fresh_location(spark, "staged"))


def export_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots per profile and dataset from panels staged once; returns the rows written.

    A complete export replaces the folder's earlier one for :func:`read_snapshot`.
    """
    return snapshot_manifest(spark, folder).select("profile", "dataset", "rows")


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return export_panels(spark, _staged(spark, folder), fresh_location(spark, stored_name("snapshots", folder)))


def read_snapshot(spark: SparkSession, folder: str, profile: str = "excl_trust_funds",
                  dataset: str = "bea_growth_endpoint") -> DataFrame:
    """One dataset of the folder's newest complete export; the first read of a folder exports it.

    A dataset or profile that the export lacks reads as an empty table.
    """
    name = stored_name("snapshots", folder)
    if latest_location(spark, name) is None:
        export_snapshots(spark, folder)
    root = latest_location(spark, name)
    path = f"{root}/{profile}/{dataset}"
    known = dataset != "bea_growth_endpoint" and path_exists(spark, path)
    schema = spark.read.parquet(path).schema if known else ENDPOINT_PANEL
    return snapshots.read_snapshot(spark, root, profile, dataset, schema)


def period_pivot_export(spark: SparkSession, folder: str, value_col: str = "price_growth",
                        profile: str = "excl_trust_funds") -> DataFrame:
    p = Panels(spark, folder)
    view = p.view.where(F.col("period").between(START, END))
    view = filters.exclude_lines(view, filters.profile_line_exclusions(profile))
    return snapshots.period_pivot(view, value_col)


def spreadsheet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Start-to-end output panel written as a spreadsheet CSV and read back as text."""
    cols = ["line_id", "industry_name", "period_start", "period_end", "quantity_growth", "price_growth",
            "qp_ratio", "qp_sign_case"]
    ep = Panels(spark, folder).endpoint().select(*cols)
    path = fresh_location(spark, "exports/bea_growth_endpoint_csv")
    snapshots.write_spreadsheet_csv(ep, path, ["line_id"], ["quantity_growth", "price_growth", "qp_ratio"])
    return snapshots.read_spreadsheet_csv(spark, path, cols)


# ---- streaming and the whole refresh ---------------------------------------------------


def stream_index_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream index responses onto the level store; returns the store after all responses.

    ``root`` keeps the stream's progress and landed batches: a call with the root of an earlier
    one reads only the responses that came since. Without it the stream starts afresh.
    """
    root = root or fresh_location(spark, "streams/index")
    registry = read_table(spark, folder, "industry_lines")
    landing.land_index_responses(spark, folder, "index_responses.parque[t]", registry, root)
    merged = landing.index_store(spark, read_table(spark, folder, "index_history"), root)
    version = f"{root}/store/{uuid.uuid4().hex}"
    store.write_table(merged, version)
    return spark.read.parquet(version)


def stream_series_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream series responses onto the raw series cache; returns the cache after all responses.

    ``root`` works as in :func:`stream_index_landing`.
    """
    root = root or fresh_location(spark, "streams/series")
    landing.land_series_responses(spark, folder, "series_responses.parque[t]", root)
    merged = landing.series_store(spark, read_table(spark, folder, "series_history"), root)
    version = f"{root}/store/{uuid.uuid4().hex}"
    store.write_table(merged, version)
    return spark.read.parquet(version)


def refresh_panels(spark: SparkSession, folder: str, start: str = START, end: str = END,
                   root: str | None = None) -> DataFrame:
    """Whole refresh; see :mod:`panelcraft.plans.refresh`.

    ``root`` keeps the stages: a call with the root of a stopped one goes on after its last
    complete stages. Without it every stage runs.
    """
    from panelcraft.plans.refresh import refresh

    return refresh(spark, folder, root or fresh_location(spark, "refresh"), start, end)

