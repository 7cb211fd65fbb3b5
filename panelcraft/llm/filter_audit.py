"""What each text filter removes, alone and beside the others, in every order of applying them.

Which documents a set of filters removes does not depend on their order, so the removals of all
32 sets of five filters answer every question: the difference between two sets is what one step
of an order removes, and a weighted least-squares fit to the sets shares the removals out among
the filters (their Shapley values).
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table

#: The filters by letter: too short, too repetitive, too many capitals, markup signs, exact copy.
FILTERS = "ABCDE"


def failure_mask(text: Column) -> Column:
    """Bits 0 to 3: which of the filters on the text itself it fails.

    A: under 100 words. B: distinct words are under 80% of all. C: over 10% of the characters are
    A to Z. D: holds one of ``#$%&*|``. Words are runs of anything but ASCII blanks.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def documents_by_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Document counts per part, set of failed filters and labels: part, mask, good, toxic, n.

    A document fails E if its text equals that of a smaller doc_id. Only a digest of each text is
    shuffled, and a text with very many copies is reduced to its least doc_id before that. A null
    text is empty; null doc_ids neither are copies nor have any; repeated rows count each.
    Documents with several labels are good or toxic if any label says so.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"),
                       failure_mask(text).alias("mask"))
    rows = write_and_read(spark, rows, "filter_failures")
    marked = labels.groupBy("doc_id").agg(
        *[F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = rows.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    first = rows.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    mask = F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, ["digest", "doc_id"], "left").groupBy("part", mask.alias("mask"), "good", "toxic").agg(F.count("*").alias("n"))


def coalition_removals(counts: DataFrame) -> DataFrame:
    """Per part, what each set of filters removes: an array ``sets`` with one entry per set.

    Bit i of the place stands for filter i. ``removed``, ``good`` and ``toxic`` count the documents
    that fail any filter of the set, ``only`` those that fail exactly its filters.
    """
    rows = counts.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
    n = F.when(F.col("mask").bitwiseAND(F.col("set")) != 0, F.col("n")).otherwise(0)
    tabled = rows.groupBy("part", "set").agg(
        F.sum("n").alias("documents"), F.sum(n).alias("removed"), F.sum(n * F.col("good")).alias("good"),
        F.sum(n * F.col("toxic")).alias("toxic"), F.sum(F.when(F.col("mask") == F.col("set"), F.col("n")).otherwise(0)).alias("only"))
    return tabled.groupBy("part").agg(
        F.max("documents").alias("documents"),
        F.array_sort(F.collect_list(F.struct("set", "removed", "good", "toxic", "only"))).alias("sets"))


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """X with ``matrix`` X = ``right``, exactly, for a regular square matrix."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[Fraction]]:
    """Row i: what the removals of each of the 2^n sets contribute to the value of filter i.

    The values are the additive fit to the removals that has the least squares under the kernel
    weights (n - 1) / (C(n, s) s (n - s)) of sets of size s, bound to add up to what all filters
    remove together. The fit is linear in the removals, so its normal equations, with one
    multiplier for the bound, are solved once for all possible removals.
    """
    sets = range(1 << n)
    kernel = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in sets if 0 < (k := s.bit_count()) < n}
    matrix = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    matrix.append([Fraction(1)] * n + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in sets] for i in range(n)]
    right.append([Fraction(int(s == sets[-1])) for s in sets])
    return solve(matrix, right)[:n]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step; see :func:`documents_by_failures`.

    ``kept`` and ``removed`` after and at the step; ``redundant``: failing this filter but removed
    before; ``unique_fails``: failing no other; ``good_lost``, ``toxic_lost``: labelled ones among
    the removed; ``shapley``: what this filter removes, summed over all orders. An empty table has
    no parts.
    """
    n = len(FILTERS)
    weights = F.from_json(F.lit(json.dumps([[int(w * factorial(n)) for w in row] for row in shapley_weights(n)])), "array<array<bigint>>")
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            own, after = 1 << i, before | 1 << i
            steps.append({"filter_order": "".join(FILTERS[k] for k in order), "step": step, "filter": i, "own": own, "before": before, "after": after})
            before = after
    table = F.from_json(F.lit(json.dumps(steps)),
                        "array<struct<filter_order: string, step: int, filter: int, own: int, before: int, after: int>>")
    parts = coalition_removals(documents_by_failures(docs, labels)).withColumn("shares", F.transform(weights, lambda row: F.aggregate(
        F.zip_with(row, "sets.removed", lambda w, r: w * r), F.lit(0).cast("bigint"), lambda total, x: total + x)))
    sets = parts.select("part", "documents", "shares", "sets", F.explode(table).alias("s")).select(
        "part", "documents", "s.*", F.get("shares", F.col("s.filter")).alias("shapley"),
        *[F.get("sets", F.col(f"s.{name}")).alias(f"_{name}") for name in ("own", "before", "after")])
    taken = lambda name: F.col(f"_after.{name}") - F.col(f"_before.{name}")
    return sets.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.col("_after.removed")).alias("kept"),
        taken("removed").alias("removed"),
        (F.col("_own.removed") - taken("removed")).alias("redundant"),
        F.col("_own.only").alias("unique_fails"),
        taken("good").alias("good_lost"),
        taken("toxic").alias("toxic_lost"),
        "shapley",
    )


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of a folder's documents by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
