"""The whole refresh: land, merge, derive, label and export in one batch job.

Each stage writes its result to a folder under ``root`` and the next stage reads that
folder, so lineage is cut at every store (a lost executor recomputes from written files).
A rerun after a stop reads the stages that are complete and writes only the others. Growth is always
derived from the merged level history, never from the newly landed years alone.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import growth, labor, segments, store
from panelcraft.plans.panels import Panels
from panelcraft.sources import responses
from panelcraft.sources.tables import complete_version, stored_name


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The stage's table under ``path``, written unless an earlier run completed it.

    Each attempt has a folder of its own, so one that was stopped midway is passed over.
    """
    done = complete_version(spark, path)
    if done is None:
        done = f"{path}/{uuid.uuid4().hex}"
        store.write_table(df, done)
    return spark.read.schema(df.schema).parquet(done)


def stage_panels(spark: SparkSession, p: Panels, root: str, stores: bool = False) -> Panels:
    """Write the panels every export reads, and point ``p`` at them.

    Merged levels, quarterly output growth and its view and the quarterly labor panel are each written
    once under ``root``; every later dataset of the run reads those files instead of re-deriving them
    from the raw inputs. With ``stores`` the merged series, the output observations and the monthly labor
    observations, which no export reads by themselves, are written too. The output side and the labor
    side are independent, so their stages are submitted together and Spark runs both chains side by side.
    """

    def quarantine():
        _stage(spark, responses.index_response_errors(p.table("index_responses")), f"{root}/quarantine/index")
        _stage(spark, responses.series_response_errors(p.table("series_responses")), f"{root}/quarantine/series")

    def output_side():
        levels = _stage(spark, p.levels, f"{root}/index_levels")
        quarterly = _stage(spark, growth.quarterly_growth_wide(levels), f"{root}/output_growth")
        observations = growth.index_growth_observations(levels, quarterly)
        if stores:
            observations = _stage(spark, observations, f"{root}/output_observations")
        view = _stage(spark, growth.growth_view(quarterly, p.registry), f"{root}/growth_view")
        return {"levels": levels, "quarterly_growth": quarterly, "observations": observations, "view": view}

    def labor_side():
        series = _stage(spark, p.series, f"{root}/series_cache") if stores else p.series
        monthly = labor.labor_monthly_rollup(series, p.crosswalk)
        if stores:
            monthly = _stage(spark, monthly, f"{root}/labor_monthly")
        quarterly = _stage(spark, labor.quarterly_labor_panel(monthly), f"{root}/labor_quarterly")
        return {"series": series, "rollup": monthly, "labor": quarterly}

    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = [pool.submit(quarantine), pool.submit(output_side), pool.submit(labor_side)]
        results = [f.result() for f in parts]
    # Derived panels of ``p`` now read the stores just written.
    for staged in results[1:]:
        p.__dict__.update(staged)
    return p


def refresh(spark: SparkSession, folder: str, root: str, start: str, end: str,
            profiles: tuple[str, ...] = ("full", "excl_trust_funds")) -> DataFrame:
    """Run the refresh into ``root`` and return the manifest of the snapshots it wrote."""
    from panelcraft.plans.jobs import MANIFEST, export_panels

    p = stage_panels(spark, Panels(spark, folder), root, stores=True)

    def label(profile: str) -> DataFrame:
        rows, _, _ = segments.labelled_lines(p.stored_features(profile, start, end))
        return rows.select(
            F.lit("BEA").alias("source"), F.lit(profile).alias("profile"), "line_id",
            "growth_regime", "cluster_id", "cluster_label",
        )

    def write_labels() -> None:
        if complete_version(spark, f"{root}/industry_labels") is not None:
            return
        # Profiles are labelled independently; their model fits run side by side.
        with ThreadPoolExecutor(max_workers=len(profiles)) as pool:
            labels = reduce(DataFrame.unionByName, pool.map(label, profiles))
        # A new version replaces the folder's label table; only then is the stage complete.
        labels = store.write_and_read(spark, labels, stored_name("industry_labels", folder))
        _stage(spark, labels, f"{root}/industry_labels")

    def write_snapshots() -> DataFrame:
        exported = complete_version(spark, f"{root}/snapshots")
        if exported is not None:
            return spark.read.schema(MANIFEST).json(f"{exported}/_manifest")
        return export_panels(spark, p, f"{root}/snapshots/{uuid.uuid4().hex}", start, end, list(profiles))

    # Model fits are many short jobs that leave cores idle; the exports, which need no labels, use them.
    with ThreadPoolExecutor(max_workers=1) as pool:
        labelled = pool.submit(write_labels)
        manifest = write_snapshots()
        labelled.result()
    return manifest
