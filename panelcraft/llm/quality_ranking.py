"""Score documents by learned pairwise preference.

A Bradley-Terry model: the chance that one document is preferred to another is the logistic
function of the difference of their scores, and a score is linear in the text's statistics. The
model is fitted on pairs in which every labelled document takes part; a quantile of all their scores
sets the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.samples import held_out
from panelcraft.llm.text_statistics import COUNTS, SHARES, with_text_statistics
from panelcraft.operators.ranking import exact_quantiles
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table

#: Scores from here on are of documents worth keeping.
PASS = 0.7


@dataclass
class Ranking:
    """Weights per feature after centring and scaling, and the raw score that meets PASS."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def distances(self) -> list[Column]:
        """Each feature's distance from the typical good text, in typical spreads and at most 10."""
        return [F.least(F.abs(F.col(f) - float(c)) / float(s), F.lit(10.0)) for f, c, s in zip(SHARES, self.centre, self.scale)]

    def raw(self) -> Column:
        return sum((x * float(w) for x, w in zip(self.distances(), self.weights)), F.lit(0.0))

    def column(self) -> Column:
        """The score between 0 and 1 as an expression over the feature columns."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.threshold - np.log(PASS / (1 - PASS))) - self.raw()))


def slope_and_bend(blocks: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean first and second derivatives of the logistic loss over the pairs within ``blocks``.

    In a block (good, bad: arrays of feature rows) every row takes part in at least four pairs. A task
    returns one row of sums.
    """
    k = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + k * k + 1)
        for batch in batches:
            for i in range(batch.num_rows):
                good, bad = (batch.column(c)[i].values.flatten().to_numpy().reshape(-1, k) for c in ("good", "bad"))
                n = 4 * max(len(good), len(bad))
                differences = good[np.arange(n) % len(good)] - bad[np.random.default_rng(7).permutation(n) % len(bad)]
                chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
                bend = (differences * (chance * (1 - chance))[:, None]).T @ differences
                total += np.concatenate([differences.T @ (1 - chance), bend.ravel(), [n]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    total = np.sum([r["sums"] for r in blocks.mapInArrow(add, "sums array<double>").collect()], axis=0)
    return total[:k] / total[-1], total[k:-1].reshape(k, k) / total[-1]


def fit_ranking(rows: DataFrame, penalty: float = 1e-3, rows_per_block: int = 8192, error: float = 1e-4) -> Ranking:
    """Fit on all ``rows`` (doc_id, is_good and the features) by the logistic loss on the differences
    of pairs of a good and a bad one.

    A feature enters as its distance from the typical good text, since text can be odd in either
    direction; what is typical has the rank error ``error``. Rows are dealt into blocks, and pairs are
    made within each. The threshold is the score quantile at the labelled share of bad rows. With one
    class missing every score passes.
    """
    model = Ranking(np.zeros(len(SHARES)), np.ones(len(SHARES)), np.zeros(len(SHARES)), 0.0)
    n_good, n_bad = rows.agg(F.count_if("is_good"), F.count_if(~F.col("is_good"))).first()
    if not n_good or not n_bad:
        return model
    good = rows.where("is_good")
    model.centre = np.array(good.approxQuantile(SHARES, [0.5], error))[:, 0]
    away = good.select(*[F.abs(F.col(f) - float(c)).alias(f) for f, c in zip(SHARES, model.centre)])
    spread = np.array(away.approxQuantile(SHARES, [0.9], error))[:, 0]
    model.scale = np.maximum(spread, 1e-3 * np.maximum(1.0, np.abs(model.centre)))

    n_blocks = math.ceil((n_good + n_bad) / rows_per_block)
    x, of = F.array(*model.distances()), lambda is_good: F.col("is_good") == is_good
    blocks = rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")).agg(
        *[F.sort_array(F.collect_list(F.when(of(value), x))).alias(name) for name, value in (("good", True), ("bad", False))])
    blocks = write_and_read(rows.sparkSession, blocks.where("size(good) > 0 and size(bad) > 0").select("good", "bad"), "quality_pairs")
    if blocks.isEmpty():
        return model
    for _ in range(50):
        slope, bend = slope_and_bend(blocks, model.weights)
        step = np.linalg.solve(bend + penalty * np.eye(len(slope)), slope - penalty * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    # halfway between the scores on both sides of the cut
    model.threshold = exact_quantiles(rows.select(model.raw().alias("raw")), "raw", [(n_bad - 0.5) / (n_good + n_bad - 1)])[0]
    return model


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, is_good and the features of every labelled document outside the held-out fold.

    Texts are described where they are read; only their statistics meet the labels.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))
    described = with_text_statistics(docs.select("doc_id", "text").where(~held_out())).select("doc_id", *SHARES)
    return write_and_read(docs.sparkSession, described.join(known, "doc_id"), "quality_statistics")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without their text, with score (0 to 1) and predicted (1 from :data:`PASS` on).

    ``labels`` has doc_id and quality (1 good, 0 bad). The fit uses every labelled document outside
    the held-out fold; then every document is scored, in one pass without a shuffle. Null and empty
    texts have a score too. A document of both labels counts as bad.
    """
    model = fit_ranking(labelled_statistics(docs, labels))
    scored = with_text_statistics(docs).withColumn("score", model.column())
    return scored.withColumn("predicted", (F.col("score") >= PASS).cast("int")).drop(*COUNTS, *SHARES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
