"""Learned decision lists over text statistics.

Rules such as ``symbol_share > 0.02 AND n_words > 30`` are found by sequential covering: a rule
grows one threshold at a time towards purity on two thirds of the labelled rows, is pruned on
the last third, and the rows it covers leave before the next rule grows. All counting happens
in Spark over one small table of binned statistics; the driver sees only counts per feature
and bin. The list becomes one conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.text_statistics import COUNTS, SHARES, labelled_sample, with_text_statistics
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table


@dataclass(frozen=True)
class Condition:
    """``feature > bound`` when ``above``, else ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        return F.col(self.feature) > self.bound if self.above else F.col(self.feature) <= self.bound

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.bound:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    """Whether a row meets every condition of a rule."""
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def first_match(rules: Sequence[Rule]) -> Column:
    """The ordered list as one expression: the text of the first rule that a row meets, or null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(matches(rule), F.lit(" AND ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Information gained on the ``p`` target rows kept when a rule narrows from (p0, n0)."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _best_condition(rows: DataFrame, features: Sequence[str], bounds: dict[str, list[float]]) -> tuple[Condition, int] | None:
    """The threshold with the largest gain on the growing rows, and how many others it lets in."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"bin_{f}").alias("bin")) for f in features]))
    counted = (rows.where("grow").select(cells.alias("c"), "target", "n").groupBy("c.feature", "c.bin")
               .agg(F.sum(F.when(F.col("target"), F.col("n")).otherwise(0)).alias("p"),
                    F.sum(F.when(F.col("target"), 0).otherwise(F.col("n"))).alias("n")).collect())
    best = None
    for feature in features:
        bins = {r["bin"]: (r["p"], r["n"]) for r in counted if r["feature"] == feature}
        p0, n0 = (sum(v[i] for v in bins.values()) for i in (0, 1))
        for k, bound in enumerate(bounds[feature]):
            p, n = (sum(v[i] for b, v in bins.items() if b <= k) for i in (0, 1))
            for above, kept_p, kept_n in ((False, p, n), (True, p0 - p, n0 - n)):
                gain = _gain(kept_p, kept_n, p0, n0)
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = gain, Condition(feature, above, bound), kept_n
    return best and best[1:]


def learn_rules(rows: DataFrame, features: Sequence[str], target: str, bins: int = 32, most_rules: int = 12,
                most_conditions: int = 4, precision: float = 0.8, least: int = 3) -> list[Rule]:
    """An ordered list of rules for rows whose boolean ``target`` is true.

    ``rows`` has the features (doubles) and ``target``; rows with a null in either are left
    out. Thresholds are among ``bins`` quantiles of each feature. A rule stays if at least
    ``precision`` of the pruning rows it covers are targets and it covers ``least`` targets in
    all. Without targets, or with nothing else, there are no rules.
    """
    spark = rows.sparkSession
    rows = rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(target).alias("target")).dropna()
    marks = [i / bins for i in range(bins)]
    # targets are few, so thresholds come from both classes
    found = rows.groupBy("target").agg(*[F.percentile_approx(f, marks).alias(f) for f in features]).collect()
    if len(found) < 2:
        return []
    bounds = {f: sorted({x for r in found for x in r[f]}) for f in features}
    place = lambda f: F.size(F.filter(F.array(*map(F.lit, bounds[f])), lambda b: b < F.col(f)))
    cells = rows.select("target", *[place(f).alias(f"bin_{f}") for f in features],
                        (F.pmod(F.xxhash64(*features), F.lit(3)) > 0).alias("grow"))
    cells = write_and_read(spark, cells.groupBy(*cells.columns).agg(F.count("*").alias("n")), "rule_statistics")

    def binned(rule: Rule) -> Column:
        met = F.lit(True)
        for c in rule:
            cut = bounds[c.feature].index(c.bound)
            met = met & (F.col(f"bin_{c.feature}") > cut if c.above else F.col(f"bin_{c.feature}") <= cut)
        return met

    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule: Rule = ()
        while len(rule) < most_conditions:
            best = _best_condition(cells.where(binned(rule)), features, bounds)
            if best is None:
                break
            rule += (best[0],)
            if not best[1]:
                break
        if not rule:
            break
        count = lambda met, of: F.coalesce(F.sum(F.when(met & of, F.col("n"))), F.lit(0))
        tests = [count(binned(rule[:k]), of) for k in range(1, len(rule) + 1)
                 for of in (F.col("target") & ~F.col("grow"), ~F.col("target") & ~F.col("grow"), F.col("target"))]
        seen = cells.agg(*[t.alias(f"t{i}") for i, t in enumerate(tests)]).first()
        worth = [((seen[3 * k] - seen[3 * k + 1]) / max(1, seen[3 * k] + seen[3 * k + 1]), -k) for k in range(len(rule))]
        k = -max(worth)[1]
        p, n, covered = seen[3 * k], seen[3 * k + 1], seen[3 * k + 2]
        if covered < least or p < precision * (p + n):
            break
        rules.append(rule[: k + 1])
        cells = cells.where(~binned(rule[: k + 1]))
    return rules


def base_failed() -> Column:
    """Too short, or largely a repetition of itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_documents(docs: DataFrame, labels: DataFrame, most_labelled: int = 5_000, examples: DataFrame | None = None) -> DataFrame:
    """Text statistics of ``docs`` (doc_id, text and others), base_failed, rule and kept.

    Rules are learned from at most about ``most_labelled`` documents per label of ``labels``
    (doc_id, quality: 0 is a document to reject) outside the held-out fold, then applied to every
    document in one pass without a shuffle. ``examples`` has the labelled documents' texts if
    ``docs`` lacks some, as after a filter that left few to reject. ``rule`` is the first learned rule that rejects the
    document, or null; ``kept`` is true when neither it nor the base limits reject it. Null texts
    count as empty and fail. Without labels only the base limits apply.
    """
    sample = labelled_sample(docs if examples is None else examples, labels, "quality", most_labelled)
    sample = write_and_read(docs.sparkSession, sample.select(*SHARES, (F.col("quality") == 0).alias("reject")), "labelled_statistics")
    rules = learn_rules(sample, SHARES, "reject")
    judged = with_text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rule", first_match(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"),
                             read_table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "rule")
