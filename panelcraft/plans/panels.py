"""Shared lazy plans over one folder of input tables.

``Panels`` reads each input once (typed scans) and builds the derived panels on demand as
lazy DataFrames: merged levels, output growth, the quarterly view, merged series, the labor
roll-up and panel, horizons, profiles and features. Nothing is computed until a query acts,
so a query only runs the part of the graph it uses, with filters pushed into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import filters, growth, labor, segments, store
from panelcraft.operators.filters import DEFAULT_WINDOW
from panelcraft.sources import responses
from panelcraft.sources.tables import latest_location, read_table, stored_name


class Panels:
    """Derived panels of the tables in ``folder``.

    With ``rebuilt_crosswalk`` the labor side uses the newest crosswalk that
    ``rebuild_crosswalk`` stored for the folder, in place of the hand-kept ``line_codes``. Tables in
    ``tables`` are taken as they are and not read from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, rebuilt_crosswalk: bool = False,
                 tables: dict[str, DataFrame] | None = None):
        self.rebuilt_crosswalk = rebuilt_crosswalk
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables = dict(tables or {})
        self._stored: dict[tuple[str, str, str], DataFrame] = {}
        self._kept: set[str] = set()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def keep(self, name: str) -> None:
        """Write a derived panel once; what is built on it from here on reads the written table."""
        if name not in self._kept:
            self.__dict__[name] = store.write_and_read(self.spark, getattr(self, name), f"kept/{name}")
            self._kept.add(name)

    @property
    def registry(self) -> DataFrame:
        return self.table("industry_lines")

    @property
    def crosswalk(self) -> DataFrame:
        if not self.rebuilt_crosswalk:
            return self.table("line_codes")
        root = latest_location(self.spark, stored_name("crosswalk", self.folder))
        if root is None:
            raise LookupError(f"no rebuilt crosswalk is stored for {self.folder}")
        return self.spark.read.parquet(f"{root}/line_codes")

    # ---- output side -------------------------------------------------------------------

    @cached_property
    def landed_levels(self) -> DataFrame:
        return responses.load_index_responses(self.table("index_responses"), self.registry)

    @cached_property
    def levels(self) -> DataFrame:
        """Merged level store: stored history upserted with every landed response."""
        return store.merge_index_levels(self.table("index_history"), self.landed_levels)

    @cached_property
    def observations(self) -> DataFrame:
        return growth.index_growth_observations(self.levels, self.quarterly_growth)

    @cached_property
    def quarterly_growth(self) -> DataFrame:
        return growth.quarterly_growth_wide(self.levels)

    @cached_property
    def view(self) -> DataFrame:
        return growth.growth_view(self.quarterly_growth, self.registry)

    def endpoint(self, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]) -> DataFrame:
        return growth.endpoint_growth(self.levels, self.registry, start, end)

    @cached_property
    def yearly(self) -> DataFrame:
        return growth.yearly_growth(self.levels, self.registry)

    def profile(self, profile: str = "excl_trust_funds", start: str = DEFAULT_WINDOW[0],
                end: str = DEFAULT_WINDOW[1]) -> DataFrame:
        return filters.profile_panel(self.view, self.registry, profile, start, end)

    def horizon(self, profile: str = "excl_trust_funds", start: str = DEFAULT_WINDOW[0],
                end: str = DEFAULT_WINDOW[1], horizon: str = "quarterly") -> DataFrame:
        return growth.horizon_panel(self.view, self.levels, self.registry, profile, start, end, horizon,
                                    latest=self.latest_period)

    @cached_property
    def latest_period(self) -> str | None:
        """Latest quarter of the whole output panel (one scalar, read once)."""
        return self.view.agg(F.max("period")).first()[0]

    def features(self, profile: str = "excl_trust_funds", start: str = DEFAULT_WINDOW[0],
                 end: str = DEFAULT_WINDOW[1]) -> DataFrame:
        return segments.industry_features(self.profile(profile, start, end))

    def stored_features(self, profile: str = "excl_trust_funds", start: str = DEFAULT_WINDOW[0],
                        end: str = DEFAULT_WINDOW[1]) -> DataFrame:
        """:meth:`features` written once to the shared work folder and read back.

        The model stages (scaling, k-means restarts, silhouette, forest, reports) read the
        features many times; a written table keeps each of them from re-deriving the panel
        from the raw inputs and cuts the lineage, so a lost executor re-reads small files.
        """
        key = (profile, start, end)
        if key not in self._stored:
            self._stored[key] = store.write_and_read(
                self.spark, self.features(profile, start, end), f"features/{profile}"
            )
        return self._stored[key]

    def yearly_history(self, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1],
                       profile: str = "excl_trust_funds") -> DataFrame:
        """Q1-to-Q1 rows inside the window keyed by their end quarter (the forecast history)."""
        y = self.yearly.where((F.col("period_start") >= start) & (F.col("period_end") <= end))
        y = filters.exclude_lines(y, filters.profile_line_exclusions(profile))
        return y.withColumn("period", F.col("period_end"))

    # ---- labor side --------------------------------------------------------------------

    @cached_property
    def landed_series(self) -> DataFrame:
        return responses.load_series_responses(self.table("series_responses"))

    @cached_property
    def series(self) -> DataFrame:
        """Merged raw series cache: stored points upserted with every landed response."""
        return store.merge_series_points(self.table("series_history"), self.landed_series)

    @cached_property
    def series_ids(self) -> DataFrame:
        return labor.expand_series_ids(self.crosswalk)

    @cached_property
    def rollup(self) -> DataFrame:
        return labor.labor_monthly_rollup(self.series, self.crosswalk)

    @cached_property
    def labor(self) -> DataFrame:
        return labor.quarterly_labor_panel(self.rollup)

    def labor_endpoint(self, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]) -> DataFrame:
        return labor.labor_endpoint_growth(self.labor, self.registry, start, end)

    @cached_property
    def labor_yearly(self) -> DataFrame:
        return labor.labor_yearly_growth(self.labor, self.registry)
