"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other; each logistic model sees the text's telling
words and word parts and the probabilities of the categories before it. While fitting, those
earlier probabilities come from models that did not see the row, so later models learn how far
to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.samples import held_out, sample_per_class
from panelcraft.llm.words import WordCodes, WordTable, small_batches, split_words
from panelcraft.sources.tables import read_table

#: Texts whose last category is at least this likely are toxic.
LIKELY = 0.5


def parts(word: str) -> list[str]:
    """The word without outer punctuation, in lower case, and its beginnings of 4 to 6 letters."""
    word = word.lower().strip(".,;:!?\"'()[]*#$%&|<>")
    return ["=" + word, *("^" + word[:n] for n in (4, 5, 6) if len(word) >= n)] if word else []


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 3e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model (the last is the constant), both classes weighing the same."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    if not len(y) or y.all() or not y.any():
        w[-1] = 6.0 if len(y) and y.all() else -6.0
        return w
    mass = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum()).astype(np.float32)
    shrink = np.full(len(w), penalty, np.float32)
    shrink[-1] = 0.0
    # accelerated gradient steps of a length that the loss's curvature allows
    v = np.ones(len(w), np.float32)
    for _ in range(20):
        v = x.T @ (mass * (x @ v))
        size = float(np.linalg.norm(v))
        v /= size
    rate = np.float32(1 / (0.3 * size + penalty))
    ahead, last = w, w
    for i in range(steps):
        w = ahead - rate * (x.T @ (mass * (logistic(x @ ahead) - y)) + shrink * ahead)
        ahead, last = w + np.float32(i / (i + 3)) * (w - last), w
    return w


@dataclass
class ToxicityChain:
    """Telling word parts and, per category, weights for them, for earlier categories and a constant."""

    categories: list[str]
    index: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category for rows of part strengths."""
        known = np.zeros((len(x), 0), x.dtype)
        for w in self.weights:
            p = logistic(np.column_stack([x, known]) @ w[:-1] + w[-1])
            known = np.column_stack([known, p])
        return known


def strength(words: np.ndarray) -> np.ndarray:
    """Evidence from the number of different words with a part: one may be chance, three are not."""
    return np.minimum(words, 3) / np.float32(3)


def telling_parts(texts: Sequence[str | None], toxic: np.ndarray, most: int = 512, least: int = 3, evidence: float = 5.0
                  ) -> tuple[dict[str, int], np.ndarray]:
    """Word parts much more frequent in toxic texts, by a two-sample test on the share of texts
    that hold them, and the strength of each part in each text."""
    codes, known, found = WordCodes(), {}, []
    for text in texts:
        own: list[int] = []
        for word in set(split_words(text)):
            if word not in known:
                known[word] = [codes[p] for p in parts(word)]
            own += known[word]
        found.append(np.array(own, np.int64))
    count = lambda rows: np.bincount(np.concatenate([np.empty(0, np.int64), *map(np.unique, rows)]), minlength=len(codes))
    n1, n0 = max(1, toxic.sum()), max(1, (~toxic).sum())
    in1, in0 = count([f for f, t in zip(found, toxic) if t]), count([f for f, t in zip(found, toxic) if not t])
    share = (in1 + in0 + 1) / (n1 + n0 + 2)
    z = (in1 / n1 - in0 / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    z[(in1 < least) | (z < evidence)] = 0
    chosen = np.argsort(-z, kind="stable")[:most]
    chosen = chosen[z[chosen] > 0]
    column = np.full(len(codes) + 1, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(found), len(chosen)), np.float32)
    for i, own in enumerate(found):
        at = column[own]
        np.add.at(x[i], at[at >= 0], 1)
    names = list(codes)
    return {names[c]: i for i, c in enumerate(chosen)}, strength(x)


def fit_chain(texts: Sequence[str | None], labels: dict[str, np.ndarray], folds: int = 3) -> ToxicityChain:
    """Fit the categories in the order of ``labels``; the last one is the overall verdict.

    Earlier probabilities used for fitting are out-of-fold: each comes from a model fitted on the
    other folds.
    """
    index, x = telling_parts(texts, np.any(list(labels.values()), axis=0))
    fold, known, weights = np.arange(len(x)) % folds, np.zeros((len(x), 0), np.float32), []
    for y in labels.values():
        seen = np.column_stack([x, known])
        weights.append(fit_logistic(seen, y))
        p = np.zeros(len(x), np.float32)
        for k in range(folds):
            w = fit_logistic(seen[fold != k], y[fold != k])
            p[fold == k] = logistic(seen[fold == k] @ w[:-1] + w[-1])
        known = np.column_stack([known, p])
    return ToxicityChain(list(labels), index, weights)


def predict_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, score (of the last category), toxic and categories
    (probability by name). A null or empty text is judged by the models' constants."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        get = chain.index.get
        sets: list[list[int]] = [[]]  # of columns; words without telling parts have the first

        def describe(words: Sequence[str]) -> np.ndarray:
            out = np.zeros(len(words), np.int32)
            for i, word in enumerate(words):
                if hit := [c for c in map(get, parts(word)) if c is not None]:
                    out[i] = len(sets)
                    sets.append(hit)
            return out

        table = WordTable(describe, 400_000)
        for batch in small_batches(batches):
            x = np.zeros((batch.num_rows, len(chain.index)), np.float32)
            for i, text in enumerate(batch.column(1).to_pylist()):
                hits = table(list(set(split_words(text))))
                for s in hits[hits > 0]:
                    x[i, sets[s]] += 1
            p = chain.probabilities(strength(x)).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p[:, -1]), pa.array(p[:, -1] >= LIKELY),
                 pa.array([list(zip(chain.categories, row)) for row in p.tolist()], pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "score", "toxic", "categories"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, toxic boolean, categories map<string,double>")


def judge_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 3000) -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) and judge every text of ``docs`` (doc_id, text, lang).

    Abuse has its own words in each language, so the chain first predicts toxicity within each
    labelled language, then overall. The fit sees at most about ``most_texts`` whole texts of each
    label outside the held-out fold; ``lang`` only names the categories and is no input of a
    prediction.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    chosen = sample_per_class(known.where(~held_out()), "_toxic", most_texts)
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    toxic, lang = np.array([r["_toxic"] == 1 for r in rows], bool), np.array([r["lang"] or "" for r in rows], object)
    categories = {f"toxic_{name}": toxic & (lang == name) for name in sorted(set(lang[toxic])) if name}
    return predict_toxicity(docs, fit_chain([r["text"] for r in rows], {**categories, "toxic": toxic}))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return judge_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
