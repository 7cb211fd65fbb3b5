"""Rules of the fitted, written and streamed reports that have no fixed output."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcraft.operators import segments
from panelcraft.plans import jobs
from panelcraft.plans.panels import Panels
from panelcraft.sources.tables import read_table
from panelcraft.streaming import landing
from tests.conftest import assert_same_rows


def _kmeans_best_cost(x: np.ndarray, k: int, starts: int = 30, seed: int = 0) -> float:
    rng = np.random.default_rng(seed)
    best = math.inf
    for _ in range(starts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(200):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, float(((x - c[lab]) ** 2).sum()))
    return best


def test_cluster_industries_is_a_good_kmeans_fixed_point(spark, odd):
    z = jobs.standardize_features(spark, odd).toPandas()
    cl = jobs.cluster_industries(spark, odd).toPandas()
    df = z.merge(cl, on=["line_id", "industry_name"])
    n = len(df)
    k = segments.cluster_count(n)
    assert len(df) == len(z) and sorted(df["cluster_id"].unique()) == list(range(k))
    firsts = df.groupby("cluster_id")["line_id"].min().sort_index().tolist()
    assert firsts == sorted(firsts)
    x = df[segments.Z_FEATURES].to_numpy()
    centres = np.array([x[df["cluster_id"] == j].mean(0) for j in range(k)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(2)
    own = d[np.arange(n), df["cluster_id"].to_numpy()]
    assert np.all(own <= d.min(1) + 1e-9)
    cost = float(own.sum())
    assert cost <= 1.02 * _kmeans_best_cost(x, k)


def test_stratified_split_counts_and_stability(spark, odd):
    reg = jobs.growth_regime(spark, odd)
    a = segments.stratified_split(reg).toPandas()
    b = segments.stratified_split(reg.repartition(5).orderBy(F.rand(3))).toPandas()
    n = len(a)
    test = a[a["split"] == "test"]
    assert len(test) == math.ceil(0.25 * n)
    sizes = a.groupby("growth_regime").size()
    if len(sizes) >= 2 and (sizes >= 2).all():
        per = test.groupby("growth_regime").size().reindex(sizes.index, fill_value=0)
        assert ((per - 0.25 * sizes).abs() < 1).all()
    assert_same_rows(a.sort_values("line_id"), b.sort_values("line_id"))


def test_classify_regimes_accuracy_and_importances(spark, odd):
    p = Panels(spark, odd)
    feats = p.stored_features()
    z = segments.standardize_features(feats)
    split = segments.stratified_split(segments.growth_regime(feats))
    pred, imp = segments.classify_regimes(z, split)
    pr = pred.toPandas()
    assert len(pr) == (split.where("split = 'test'").count())
    assert (pr["actual"] == pr["predicted"]).mean() >= 0.85
    w = imp.toPandas()["importance"]
    assert (w >= 0).all() and w.sum() == pytest.approx(1.0)


def test_model_summary_and_labels(spark, odd):
    s = jobs.model_summary(spark, odd).toPandas()
    labels = jobs.industry_labels(spark, odd).toPandas()
    for profile in ("full", "excl_trust_funds"):
        rows = s[s["profile"] == profile]
        lines = int(rows.loc[rows["kind"] == "lines", "n"].iloc[0])
        assert rows.loc[rows["kind"] == "cluster", "n"].sum() == lines
        assert rows.loc[rows["kind"] == "regime", "n"].sum() == lines
        lab = labels[labels["profile"] == profile]
        assert len(lab) == lines and set(lab["source"]) == {"BEA"}
        regimes = jobs.growth_regime(spark, odd) if profile == "excl_trust_funds" else None
        if regimes is not None:
            want = regimes.toPandas().set_index("line_id")["growth_regime"]
            assert (lab.set_index("line_id")["growth_regime"] == want.reindex(lab["line_id"]).to_numpy()).all()
    assert 59 not in set(labels.loc[labels["profile"] == "excl_trust_funds", "line_id"])


def test_forecast_panel_rules(spark, small):
    fp = jobs.forecast_panel(spark, small).toPandas()
    tw = jobs.training_window(spark, small).toPandas()
    fut = jobs.future_periods(spark, small).toPandas()
    hist = fp[~fp["is_forecast"]]
    with_future = set(fut["industry_name"])
    assert len(hist) == len(tw[tw["industry_name"].isin(with_future)])
    f = fp[fp["is_forecast"]]
    assert f["actual"].isna().all()
    assert np.isfinite(f[["forecast", "lower", "upper"]].to_numpy()).all()
    assert (f["lower"] <= f["forecast"]).all() and (f["forecast"] <= f["upper"]).all()
    fitted = set(f["industry_name"])
    long_enough = set(tw.groupby("industry_name").size().loc[lambda s: s >= 6].index) & with_future
    assert fitted <= long_enough
    assert len(f) == len(fut[fut["industry_name"].isin(fitted)])


def test_stream_landing_in_batches_and_after_a_restart_equals_the_batch_merge(spark, small):
    src = tempfile.mkdtemp(prefix="landing-src-")
    rows = pd.read_parquet(f"{small}/index_responses.parquet")
    shuffled = rows.sample(frac=1.0, random_state=1)
    cut = [round(i * len(shuffled) / 4) for i in range(5)]
    parts = [shuffled.iloc[cut[i]:cut[i + 1]] for i in range(4)]
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "store")
    registry = read_table(spark, small, "industry_lines")
    for i, part in enumerate(parts[:2]):
        part.to_parquet(f"{src}/part_{i}.parquet")
    landing.land_index_responses(spark, src, "*.parquet", registry, root, files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        part.to_parquet(f"{src}/part_{i}.parquet")
    landing.land_index_responses(spark, src, "*.parquet", registry, root, files_per_trigger=1)
    landing.land_index_responses(spark, src, "*.parquet", registry, root, files_per_trigger=1)
    got = landing.index_store(spark, read_table(spark, small, "index_history"), root).toPandas()
    assert_same_rows(got, jobs.merge_index_history(spark, small).toPandas())


@pytest.mark.parametrize("table, stream, merge", [
    ("index_responses", jobs.stream_index_landing, jobs.merge_index_history),
    ("series_responses", jobs.stream_series_landing, jobs.merge_series_history),
])
def test_stream_of_a_folder_of_part_files_resumes_and_equals_the_batch_merge(spark, small, tmp_path, table, stream, merge):
    for name in ("industry_lines", "index_history", "series_history"):
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows, parts = pd.read_parquet(f"{small}/{table}.parquet"), tmp_path / f"{table}.parquet"
    parts.mkdir()
    root = str(tmp_path / "progress")
    rows[::2].to_parquet(parts / "part-0.parquet")
    stream(spark, str(tmp_path), root)
    rows[1::2].to_parquet(parts / "part-1.parquet")
    got = stream(spark, str(tmp_path), root)
    assert_same_rows(got.toPandas(), merge(spark, small).toPandas())
    landed = spark.read.parquet(f"{root}/landed")
    assert landed.select("batch_id").distinct().count() == 2


def test_refresh_twice_changes_nothing(spark, small):
    from panelcraft.plans.refresh import refresh
    from panelcraft.sources.tables import complete_version

    base = tempfile.mkdtemp(prefix="refresh-")
    a = refresh(spark, small, f"{base}/one", "2019-Q1", "2026-Q1").drop("exported_at").toPandas()
    b = refresh(spark, small, f"{base}/two", "2019-Q1", "2026-Q1").drop("exported_at").toPandas()
    assert_same_rows(a, b)
    stored = lambda run, name: spark.read.parquet(complete_version(spark, f"{base}/{run}/{name}"))
    for name in ("index_levels", "labor_quarterly", "industry_labels"):
        assert_same_rows(stored("one", name).toPandas(), stored("two", name).toPandas())
    labels = stored("one", "industry_labels")
    assert labels.count() == labels.select("profile", "line_id").distinct().count()


def test_replacing_a_table_writes_a_new_version_and_readers_take_the_newest(spark):
    from panelcraft.operators import store
    from panelcraft.sources.tables import fresh_location, latest_location

    old = fresh_location(spark, "test_versions/table")
    store.write_table(spark.createDataFrame([(1,)], "x int"), old)
    new = fresh_location(spark, "test_versions/table")
    store.write_table(spark.createDataFrame([(2,)], "x int"), new)
    assert latest_location(spark, "test_versions/table") == new
    assert [r[0] for r in spark.read.parquet(old).collect()] == [1]
    with pytest.raises(Exception):
        store.write_table(spark.createDataFrame([(3,)], "x int"), new)
