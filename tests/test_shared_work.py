"""Shared steps run once: bodies are parsed once, and panels that several results need are derived once."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from panelcraft.operators import labor, segments
from panelcraft.plans import jobs
from panelcraft.plans.panels import Panels
from panelcraft.plans.refresh import stage_panels


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def scans(df, column: str) -> int:
    """How often the plan reads a table that has ``column``."""
    return sum("Relation [" in line and column + "#" in line for line in plan(df).splitlines())


def test_bodies_are_parsed_once(spark, small):
    p = Panels(spark, small)
    assert plan(p.landed_series).count("from_json(") == 1
    # the envelope, then its results as a list or as an object
    assert plan(p.landed_levels).count("from_json(") == 3


def test_growth_reads_the_level_history_once(spark, small):
    p = Panels(spark, small)
    assert scans(p.view, "loaded_at") == 1
    assert scans(p.yearly, "loaded_at") == 1


def test_yearly_labor_growth_reads_the_series_once(spark, small):
    assert scans(Panels(spark, small).labor_yearly, "series_id") == 1


def test_horizons_share_written_panels(spark, small):
    for query in (jobs.labor_horizon_panel, jobs.joined_horizon_panel):
        df = query(spark, small)
        assert scans(df, "loaded_at") == scans(df, "series_id") == 0


def test_exports_share_the_written_view(spark, small, tmp_path):
    view = stage_panels(spark, Panels(spark, small), str(tmp_path)).view
    assert any("/growth_view/" in f for f in view.inputFiles())
    assert "Join" not in plan(view)


def test_merges_shuffle_and_sort_their_candidates_once(spark, small):
    p = Panels(spark, small)
    for merged, key in ((p.levels, "line_id"), (p.series, "series_id")):
        physical = merged._jdf.queryExecution().executedPlan().toString()
        assert sum("hashpartitioning" in line and key in line for line in physical.splitlines()) == 1
        assert sum("Sort [" in line and key in line for line in physical.splitlines()) == 1


def test_quarters_are_averaged_in_a_hash_table(spark):
    rollup = spark.createDataFrame([(1, m, "employment_thousands", v) for m, v in (("2024-01", 1.0), ("2024-02", 3.0), ("2024-04", 4.0))],
                                   "line_id bigint, period_month string, metric string, value double")
    panel = labor.quarterly_labor_panel(rollup)
    assert plan(panel).count("Aggregate [") == 1  # counting distinct months would add more
    assert [(r["period"], r["n_months"], r["employment_thousands"]) for r in panel.orderBy("period").collect()] == [
        ("2024-Q1", 2, 2.0), ("2024-Q2", 1, 4.0)]


def test_exports_write_only_the_panels_they_read(spark, small, tmp_path):
    stage_panels(spark, Panels(spark, small), str(tmp_path))
    assert {f.name for f in tmp_path.iterdir()} == {"quarantine", "index_levels", "output_growth", "growth_view", "labor_quarterly"}


def test_points_are_joined_to_lines_as_one_row_per_code(spark):
    points = spark.createDataFrame([(f"CES00000001{s}", "2024-01", 1.0) for s in ("01", "03", "11")] + [("CES0000000102", "2024-01", 9.0)],
                                   "series_id string, period_month string, value double")
    crosswalk = spark.createDataFrame([(7, "1*")], "bea_line_id bigint, ces_industry_code string")
    assert [tuple(r) for r in labor.map_series_to_lines(points, crosswalk).collect()] == [(7, "2024-01", 1.0, 1.0, 1.0)]


def test_lines_are_not_joined_through_the_driver(spark):
    features = spark.createDataFrame([(1, "a", 0.1, 0.1, 0.1, 0.1, 1.0)], ["line_id", "industry_name", *segments.FEATURES])
    clusters = features.selectExpr("line_id", "industry_name", "0 as cluster_id")
    legend = segments.cluster_legend(features, clusters)
    assert "SortMergeJoin" in legend._jdf.queryExecution().sparkPlan().toString()


def test_merged_series_keep_the_metrics_of_an_industry_side_by_side(spark, small):
    rows = Panels(spark, small).series.withColumn("part", F.spark_partition_id()).collect()
    runs = [industry for industry, _ in groupby((r["part"], r["series_id"][:-2]) for r in rows)]
    assert len(runs) == len(set(runs))


def test_each_clustering_is_fitted_once_on_vectors_that_mllib_keeps(spark, monkeypatch):
    cached, fit = [], segments.KMeans.fit
    monkeypatch.setattr(segments.KMeans, "fit", lambda self, df: cached.append(df.storageLevel.useMemory) or fit(self, df))
    points = spark.createDataFrame([(i, f"industry {i}", *[float(i % 2 * 9 + i / 99)] * 5) for i in range(12)], ["line_id", "industry_name", *segments.Z_FEATURES])
    clusters = {r["line_id"]: r["cluster_id"] for r in segments.cluster_industries(points, restarts=2).collect()}
    assert clusters == {i: i % 2 for i in range(12)}
    assert cached == [False, False]
