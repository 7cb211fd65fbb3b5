"""Bring stored panels up to date with newly landed responses, touching only what they change.

A state is one folder of tables: merged levels and series, output growth and the labor panels,
complete up to a time. An update starts from the state that an earlier run stored, merges the later
responses into its stores, finds the lines whose figures changed, and derives growth for those lines
alone; all others are carried over. The new state is published at once by its completion marker, so
readers see the old tables or the new ones, and a run that stopped midway leaves nothing behind that
a later one would read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import growth, labor, store
from panelcraft.plans.panels import Panels
from panelcraft.sources import responses
from panelcraft.sources.tables import complete_version, fresh_location, mark_complete, path_exists, stored_name, table_stamp, work_root

TABLES = ["levels", "observations", "series", "labor_monthly", "labor_quarterly"]
RESPONSES = ["index_responses", "series_responses"]
OUTPUT_METRICS = ["quantity_growth", "price_growth"]
LABOR_METRICS = ["employment_thousands_growth", "avg_hourly_earnings_growth"]
NEWER = "unix_micros(fetched_at) > {0}"


def state_name(folder: str) -> str:
    return stored_name("panel_state", folder)


def stored_panel(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder's newest complete state, one of :data:`TABLES`."""
    root = complete_version(spark, f"{work_root(spark)}/{state_name(folder)}")
    if root is None:
        raise LookupError(f"no panel state is stored for {folder}")
    return spark.read.parquet(f"{root}/{table}")


def inputs_digest(p: Panels, micros: int) -> str:
    """Names all inputs up to a time, so that a stored state is only taken up if it was made from them.

    Histories and dimensions go by their files; of the responses, which keep coming, the ids and
    times up to ``micros`` are added up, which no order or partitioning changes.
    """
    parts = [table_stamp(p.spark, p.folder, name) for name in ("index_history", "series_history", "industry_lines", "line_codes")]
    for name in RESPONSES:
        rows = p.table(name).where(f"not ({NEWER.format(micros)})")
        parts += map(str, rows.agg(F.sum(F.xxhash64("response_id", "fetched_at").cast("decimal(38,0)")), F.count("*")).first())
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def find_state(spark: SparkSession, folder: str, micros: int, digest: str) -> str | None:
    """The newest complete state up to ``micros`` made from the same inputs."""
    base = f"{work_root(spark)}/{state_name(folder)}"
    if not path_exists(spark, base):
        return None
    made = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").schema("micros bigint, digest string, root string").json(base)
    roots = [r["root"] for r in made.where((F.col("micros") == micros) & (F.col("digest") == digest)).collect()]
    return max((r for r in roots if path_exists(spark, f"{r}/_SUCCESS")), default=None)


def publish(spark: SparkSession, root: str, micros: int, digest: str) -> None:
    """Name what the state was made from, then mark it complete."""
    spark.createDataFrame([(micros, digest, root)], "micros bigint, digest string, root string").coalesce(1).write.json(f"{root}/made_from")
    mark_complete(spark, root)


def first_state(p: Panels, micros: int, digest: str) -> str:
    """A state built from the whole histories and the responses up to a time."""
    root = fresh_location(p.spark, state_name(p.folder))
    old = Panels(p.spark, p.folder, tables={name: p.table(name).where(f"not ({NEWER.format(micros)})") for name in RESPONSES})
    side_by_side(
        lambda: write_output(root, write(old.levels, f"{root}/levels")),
        lambda: write_labor(root, write(old.series, f"{root}/series"), old.crosswalk),
    )
    publish(p.spark, root, micros, digest)
    return root


def side_by_side(*sides: Callable[[], None]) -> None:
    """Run the output side and the labor side, which do not need each other, at the same time."""
    with ThreadPoolExecutor(max_workers=len(sides)) as pool:
        for side in [pool.submit(s) for s in sides]:
            side.result()


def write(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, so that what follows does not derive it again."""
    store.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def of_lines(df: DataFrame, lines: DataFrame | None, col: str = "line_id") -> DataFrame:
    return df if lines is None else df.join(lines.withColumnRenamed("line_id", col), col, "left_semi")


def carried(fresh: DataFrame, old: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """Rows derived for ``lines``, with the old rows of all other lines."""
    return fresh if old is None else fresh.unionByName(old.join(lines, "line_id", "left_anti"))


def write_output(root: str, levels: DataFrame, lines: DataFrame | None = None, observations: DataFrame | None = None) -> None:
    """Write output growth, derived for ``lines`` (None: for all); ``observations`` supply the others."""
    write(carried(growth.index_growth_observations(of_lines(levels, lines)), observations, lines), f"{root}/observations")


def write_labor(root: str, series: DataFrame, crosswalk: DataFrame, lines: DataFrame | None = None,
                monthly: DataFrame | None = None) -> None:
    """Write the labor panels, derived for ``lines`` (None: for all); ``monthly`` supplies the others."""
    fresh = labor.labor_monthly_rollup(series, of_lines(crosswalk, lines, "bea_line_id"))
    monthly = write(carried(fresh, monthly, lines), f"{root}/labor_monthly")
    # a line's quarters need only its own months, few enough to be derived again
    write(labor.quarterly_labor_panel(monthly), f"{root}/labor_quarterly")


def changed_rows(old: DataFrame, new: DataFrame, key: list[str], time: str, micros: int) -> DataFrame:
    """Rows of ``new`` whose value is not what ``old`` has for the key.

    Only a row that landed after ``micros`` can have replaced another, so the others are not compared.
    """
    before = old.select(*key, F.col("value").alias("before"), F.lit(True).alias("known"))
    landed = new.where(F.unix_micros(time) > micros)
    return landed.join(before, key, "left").where(F.col("known").isNull() | ~F.col("value").eqNullSafe(F.col("before")))


def growth_rows(root: str, spark: SparkSession) -> DataFrame:
    """(line_id, period, metric, value) of all known growth figures of a state."""
    output = spark.read.parquet(f"{root}/observations").where(F.col("metric").isin(*OUTPUT_METRICS))
    panel = spark.read.parquet(f"{root}/labor_quarterly").unpivot(["line_id", "period"], LABOR_METRICS, "metric", "value")
    return output.select("line_id", "period", "metric", "value").unionByName(panel).where(F.col("value").isNotNull())


def compare_states(spark: SparkSession, old: str, new: str, tolerance: float = 1e-9) -> DataFrame:
    """Growth figures that differ between two states or are known in one only."""
    key = ["line_id", "period", "metric"]
    both = growth_rows(old, spark).withColumnRenamed("value", "old_value").join(
        growth_rows(new, spark).withColumnRenamed("value", "new_value"), key, "full")
    same = F.coalesce(F.abs(F.col("old_value") - F.col("new_value")) <= tolerance, F.lit(False))
    return both.where(~same).select(*key, "old_value", "new_value")


def to_micros(spark: SparkSession, p: Panels, since: str | None) -> int:
    """A time in microseconds; by default that of the latest stored index level."""
    if since is not None:
        return spark.range(1).select(F.unix_micros(F.lit(str(since)).cast("timestamp"))).first()[0]
    latest = p.table("index_history").agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    return -(2**62) if latest is None else latest


def incremental_refresh(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """Update the folder's stored panels with the responses fetched after ``since``; returns what changed.

    The state up to ``since`` is taken from an earlier run, or built if there is none. Responses that
    cannot be used go to the new state's ``quarantine``, the changes to its ``changes``. Without later
    responses nothing is written and nothing has changed.
    """
    p = Panels(spark, folder)
    micros = to_micros(spark, p, since)
    digest = inputs_digest(p, micros)
    old = find_state(spark, folder, micros, digest) or first_state(p, micros, digest)
    later = {name: p.table(name).where(NEWER.format(micros)) for name in RESPONSES}
    latest = max((r for name in RESPONSES if (r := later[name].agg(F.max(F.unix_micros("fetched_at"))).first()[0]) is not None), default=None)
    if latest is None:
        return compare_states(spark, old, old)

    before = {name: spark.read.parquet(f"{old}/{name}") for name in TABLES}
    root = fresh_location(spark, state_name(folder))
    store.write_table(responses.index_response_errors(later["index_responses"]), f"{root}/quarantine/index")
    store.write_table(responses.series_response_errors(later["series_responses"]), f"{root}/quarantine/series")

    # The merged stores are written first: the search for changed lines and the panels read them.
    def output_side():
        landed = responses.load_index_responses(later["index_responses"], p.registry)
        levels = write(store.merge_index_levels(before["levels"], landed), f"{root}/levels")
        lines = changed_rows(before["levels"], levels, store.INDEX_KEY, "updated_at", micros).select("line_id").distinct()
        write_output(root, levels, store.write_and_read(spark, lines, "changed_lines/output"), before["observations"])

    def labor_side():
        landed = responses.load_series_responses(later["series_responses"])
        series = write(store.merge_series_points(before["series"], landed), f"{root}/series")
        moved = changed_rows(before["series"], series, store.SERIES_KEY, "fetched_at", micros).select("series_id").distinct()
        lines = p.series_ids.join(moved, "series_id", "left_semi").select(F.col("bea_line_id").alias("line_id")).distinct()
        write_labor(root, series, p.crosswalk, store.write_and_read(spark, lines, "changed_lines/labor"), before["labor_monthly"])

    side_by_side(output_side, labor_side)
    store.write_table(compare_states(spark, old, root), f"{root}/changes")
    publish(spark, root, latest, inputs_digest(p, latest))
    return spark.read.parquet(f"{root}/changes")
