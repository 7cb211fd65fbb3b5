"""The four panel views, open to SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.operators import compare, labor
from panelcraft.plans.panels import Panels

#: What data each industry has.
DATA_BY_INDUSTRY = """
SELECT c.bea_line_id, c.bea_industry_name, c.ces_code_count,
       coalesce(g.n, 0) AS growth_quarters, coalesce(m.n, 0) AS labor_months, coalesce(b.n, 0) AS compared_quarters
FROM v_crosswalk_coverage c
LEFT JOIN (SELECT line_id, count(*) AS n FROM v_bea_growth GROUP BY line_id) g ON g.line_id = c.bea_line_id
LEFT JOIN (SELECT line_id, count(*) AS n FROM v_bls_monthly GROUP BY line_id) m ON m.line_id = c.bea_line_id
LEFT JOIN (SELECT bea_line_id, count(*) AS n FROM v_bea_bls_comparison GROUP BY bea_line_id) b ON b.bea_line_id = c.bea_line_id
"""


def panel_session(spark: SparkSession, folder: str) -> SparkSession:
    """A session on the same cluster in which the views of ``folder`` are open to any statement.

    * ``v_bea_growth``: output growth per line and quarter
    * ``v_bls_monthly``: labor levels per line and month
    * ``v_crosswalk_coverage``: labor codes per line
    * ``v_bea_bls_comparison``: output and labor growth side by side

    The views are names in this session alone, so those of several folders do not mix and the
    caller's own tables stay as they are. A view is computed when a statement reads it, with the
    statement's filters and columns pushed into its scans.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    p = Panels(own, folder)
    p.view.createOrReplaceTempView("v_bea_growth")
    labor.monthly_view(p.rollup, p.registry).createOrReplaceTempView("v_bls_monthly")
    compare.crosswalk_coverage(p.registry, p.crosswalk).createOrReplaceTempView("v_crosswalk_coverage")
    compare.comparison_view(p.registry, p.view, p.labor, p.crosswalk).createOrReplaceTempView("v_bea_bls_comparison")
    return own


def panel_sql(spark: SparkSession, folder: str, statement: str = DATA_BY_INDUSTRY) -> DataFrame:
    """The result of a SELECT over the views of :func:`panel_session`; by default, what data each
    industry has."""
    return panel_session(spark, folder).sql(statement)
