"""Updating stored panels with later responses, against building them anew from all inputs."""

from __future__ import annotations

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcraft.plans import incremental, jobs
from panelcraft.plans.panels import Panels
from panelcraft.sources.tables import fresh_location
from tests.conftest import assert_same_rows

KEY = ["line_id", "period", "metric"]


def growth_figures(p: Panels) -> pd.DataFrame:
    output = p.observations.where(F.col("metric").isin(*incremental.OUTPUT_METRICS)).select(*KEY, "value")
    labor = p.labor.unpivot(["line_id", "period"], incremental.LABOR_METRICS, "metric", "value")
    return output.unionByName(labor).dropna().toPandas()


def expected_changes(spark, folder: str, since: str) -> pd.DataFrame:
    full = Panels(spark, folder)
    early = {n: full.table(n).where(F.col("fetched_at") <= F.lit(since).cast("timestamp")) for n in incremental.RESPONSES}
    old, new = growth_figures(Panels(spark, folder, tables=early)), growth_figures(full)
    both = old.merge(new, on=KEY, how="outer", suffixes=("_old", "_new"))
    both = both[~((both.value_old - both.value_new).abs() <= 1e-9)]
    return both.rename(columns={"value_old": "old_value", "value_new": "new_value"})


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory) -> str:
    """Tables of their own: stored states are kept per folder."""
    path = str(tmp_path_factory.mktemp("landed") / "tables")
    shutil.copytree(small, path)
    return path


def test_an_update_equals_a_rebuild_and_the_next_one_starts_from_it(spark, folder, monkeypatch):
    changes = jobs.incremental_refresh(spark, folder)
    since = Panels(spark, folder).table("index_history").agg(F.max("loaded_at").cast("string")).first()[0]
    expected = expected_changes(spark, folder, since)
    assert len(expected)
    assert_same_rows(changes.toPandas(), expected)
    stored = incremental.stored_panel(spark, folder, "labor_quarterly")
    assert_same_rows(stored.toPandas(), Panels(spark, folder).labor.toPandas())
    observations = incremental.stored_panel(spark, folder, "observations")
    assert_same_rows(observations.toPandas(), Panels(spark, folder).observations.toPandas())

    # both states are stored now: neither is built again
    monkeypatch.setattr(incremental, "first_state", None)
    times = [Panels(spark, folder).table(n).agg(F.max("fetched_at").cast("string")).first()[0] for n in incremental.RESPONSES]
    assert jobs.incremental_refresh(spark, folder, max(times)).count() == 0
    assert_same_rows(jobs.incremental_refresh(spark, folder, since).toPandas(), expected)


def test_a_stopped_update_is_passed_over(spark, folder, monkeypatch):
    jobs.incremental_refresh(spark, folder)
    before = incremental.stored_panel(spark, folder, "levels").inputFiles()

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "compare_states", stop)
    with pytest.raises(RuntimeError):
        jobs.incremental_refresh(spark, folder)
    assert incremental.stored_panel(spark, folder, "levels").inputFiles() == before


def test_only_rows_that_landed_later_are_compared(spark):
    rows = spark.createDataFrame([(1, 5.0, 10), (2, 6.0, 20), (3, 7.0, 20)], "k int, value double, s long")
    old = spark.createDataFrame([(1, 4.0), (2, 6.0), (3, 1.0)], "k int, value double")
    new = rows.withColumn("t", F.timestamp_seconds("s"))
    assert [r["k"] for r in incremental.changed_rows(old, new, ["k"], "t", 15_000_000).collect()] == [3]


def test_without_a_state_there_is_nothing_to_read(spark):
    with pytest.raises(LookupError):
        incremental.stored_panel(spark, fresh_location(spark, "nothing_here"), "levels")
