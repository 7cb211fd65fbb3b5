"""Data-quality audits: missing series, cache coverage, two-source agreement, constraints.

Every audit is a join plus aggregates; verdicts are computed in Spark and the reports are
small (one row per metric, rule or series).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REPORT = "metric string, pairs bigint, within_tol bigint, share double, mean_abs_diff double, max_abs_diff double, passed boolean"


def missing_series(ids: DataFrame, series: DataFrame) -> DataFrame:
    """Expected employment series ids without any stored or landed row."""
    expected = ids.where(F.col("metric") == "employment_thousands").select("series_id").distinct()
    found = series.select("series_id").distinct()
    tagged = expected.join(found.withColumn("found", F.lit(True)), "series_id", "left")
    return tagged.agg(
        F.count(F.lit(1)).alias("expected"),
        F.count(F.when(F.col("found"), 1)).alias("found"),
        F.count(F.when(F.col("found").isNull(), 1)).alias("missing"),
        F.sort_array(F.collect_list(F.when(F.col("found").isNull(), F.col("series_id")))).alias("missing_ids"),
    ).select(
        F.col("expected").cast("long"), F.col("found").cast("long"), F.col("missing").cast("long"), "missing_ids"
    )


def series_coverage(ids: DataFrame, raw: DataFrame, start_year: int = 2014, end_year: int = 2026) -> DataFrame:
    """Per expected series: year span of its stored rows and whether it covers the requested years."""
    span = raw.groupBy("series_id").agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    j = ids.select("series_id").distinct().join(span, "series_id", "left")
    covered = F.coalesce((F.col("min_year") <= start_year) & (F.col("max_year") >= end_year), F.lit(False))
    return j.select("series_id", F.col("min_year").cast("int"), F.col("max_year").cast("int"), covered.alias("covered"))


def agreement_report(a: DataFrame, b: DataFrame, key: list[str], metrics: list[str], tol: float,
                     all_within: bool, min_share: float | None = None,
                     abs_limit: float | None = None, extra_pass: F.Column | None = None,
                     total_pairs: bool = False) -> DataFrame:
    """Per metric: pairs, count and share within ``tol``, mean and max absolute difference, pass.

    ``a`` and ``b`` are long (key..., metric, value). A metric passes with at least one pair
    and either every pair within tolerance (``all_within``) or a share of at least
    ``min_share``. A final ``overall`` row passes when every metric does (and ``extra_pass``);
    it has the sum of all pairs only with ``total_pairs``.
    """
    spark = a.sparkSession
    j = a.select(*key, "metric", F.col("value").alias("va")).join(
        b.select(*key, "metric", F.col("value").alias("vb")), [*key, "metric"]
    ).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    if abs_limit is not None:
        j = j.where((F.abs("va") < abs_limit) & (F.abs("vb") < abs_limit))
    d = F.abs(F.col("va") - F.col("vb"))
    stats = j.groupBy("metric").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(d <= tol, 1)).alias("within_tol"),
        F.avg(d).alias("mean_abs_diff"),
        F.max(d).alias("max_abs_diff"),
    )
    names = spark.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, ord int")
    r = names.join(stats, "metric", "left").select(
        "metric", "ord",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("within_tol", F.lit(0)).cast("long").alias("within_tol"),
        F.try_divide(F.col("within_tol"), F.col("pairs")).cast("double").alias("share"),
        "mean_abs_diff", "max_abs_diff",
    )
    ok = F.col("pairs") > 0
    ok = ok & ((F.col("within_tol") == F.col("pairs")) if all_within else (F.col("share") >= F.lit(min_share)))
    r = r.withColumn("passed", F.coalesce(ok, F.lit(False)))
    overall_pass = F.coalesce(F.min(F.col("passed").cast("int")) == 1, F.lit(False))
    if extra_pass is not None:
        overall_pass = overall_pass & extra_pass
    overall = r.agg(
        F.lit("overall").alias("metric"), F.lit(len(metrics)).alias("ord"),
        (F.sum("pairs") if total_pairs else F.lit(None)).cast("long").alias("pairs"),
        F.lit(None).cast("long").alias("within_tol"), F.lit(None).cast("double").alias("share"),
        F.lit(None).cast("double").alias("mean_abs_diff"), F.lit(None).cast("double").alias("max_abs_diff"),
        overall_pass.alias("passed"),
    )
    return r.unionByName(overall).orderBy("ord").drop("ord")


def first_per_key(df: DataFrame, key: list[str], value: str = "value",
                  order: tuple[str, ...] = ("path", "row_no", "col")) -> DataFrame:
    """One value per key: the value of the row first in ``order`` (file, then row, then column)."""
    return df.groupBy(*key).agg(F.min_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared rule of the stored tables (Parquet enforces none of them)."""
    rules = []

    def unique(t, cols):
        df = tables[t]
        v = df.select(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*cols)).alias("d")).select(
            (F.col("n") - F.col("d")).alias("violations")
        )
        rules.append(v.select(F.lit(t).alias("table"), F.lit("unique").alias("rule"),
                              F.lit(",".join(cols)).alias("columns"), F.col("violations").cast("long")))

    def count_rule(t, rule, cols, bad):
        df = tables[t]
        v = df.agg(F.count(F.when(bad, 1)).cast("long").alias("violations"))
        rules.append(v.select(F.lit(t).alias("table"), F.lit(rule).alias("rule"),
                              F.lit(",".join(cols)).alias("columns"), "violations"))

    unique("industry_lines", ["line_id"])
    for c in ("industry_name", "indent_level", "is_private"):
        count_rule("industry_lines", "not_null", [c], F.col(c).isNull())
    count_rule("industry_lines", "allowed", ["plot_level"],
               F.col("plot_level").isNotNull() & ~F.col("plot_level").isin("exclude", "aggregate", "sector", "subsector", "other"))
    unique("line_codes", ["bea_line_id", "ces_industry_code"])
    count_rule("line_codes", "allowed", ["aggregation"],
               F.col("aggregation").isNull() | ~F.col("aggregation").isin("direct", "multi"))
    count_rule("line_codes", "pattern", ["ces_industry_code"],
               ~F.coalesce(F.col("ces_industry_code").rlike("^[0-9]{8}$"), F.lit(False)))
    unique("index_history", ["line_id", "period", "metric"])
    count_rule("index_history", "not_null", ["value"], F.col("value").isNull())
    count_rule("index_history", "allowed", ["metric"],
               F.col("metric").isNull() | ~F.col("metric").isin("quantity_index", "price_index"))
    unique("series_history", ["series_id", "period_month"])
    count_rule("series_history", "not_null", ["value"], F.col("value").isNull())
    count_rule("series_history", "allowed", ["period"],
               ~F.coalesce(F.col("period").rlike("^M(0[1-9]|1[0-2])$"), F.lit(False)))
    return reduce(DataFrame.unionByName, rules)
