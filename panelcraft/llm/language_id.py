"""Language of each word, and so of each text, by a linear-chain conditional random field.

A text may switch languages. Each word has a score per language from its affixes, letter
n-grams and a lexicon of frequent words; learned transition scores say how likely a switch is;
the forward-backward algorithm turns both into a probability per word and language. A text's
language is the one with the largest mean probability over its words.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.samples import held_out, sample_per_class
from panelcraft.llm.words import WordTable, sized_batches, split_words
from panelcraft.sources.tables import read_table

#: The answer for texts without a letter.
UNDETERMINED = "und"
MARKS = string.punctuation + string.digits


def bare(word: str) -> str:
    """The word in lower case, without outer punctuation and digits."""
    return word.lower().strip(MARKS)


def features(word: str) -> list[str]:
    """Lexicon, affix and letter n-gram features of a word."""
    word = bare(word)
    edged = f"^{word}$"
    found = ["=" + word, *(edged[:n] for n in (2, 3, 4)), *(edged[-n:] for n in (2, 3, 4))]
    return found + [edged[i : i + n] for n in (2, 3) for i in range(1, len(word) - n + 2)]


@dataclass
class LanguageModel:
    """Weights by feature and language, and transition scores (from, to)."""

    languages: list[str]
    index: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Sequence[str]) -> np.ndarray:
        """Score per word and language, and 1 in a last column for words with a letter."""
        get, known, ends = self.index.get, [], []
        for word in words:
            known += [i for i in map(get, features(word)) if i is not None]
            ends.append(len(known))
        total = np.zeros((len(known) + 1, len(self.languages)))
        np.cumsum(self.weights[np.array(known, np.int64)], axis=0, out=total[1:])
        ends = np.array(ends, np.int64)
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        out[:, :-1] = total[ends] - total[np.concatenate([[0], ends[:-1]])] if len(words) else 0
        out[:, -1] = [any(map(str.isalpha, w)) for w in words]
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward values, word factors and backward values of many texts side by side.

    ``scores`` holds the words of all texts in a row, ``lengths`` the (positive) words of each
    text, longest first. Step t works on word t of every text that has one; values are scaled
    per word, which leaves their ratios right.
    """
    starts, n = np.cumsum(lengths) - lengths, len(lengths)
    factors = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -60, 0)).astype(np.float64)
    move = np.exp(transitions)
    alive = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if n else 0) + 1), side="right")
    forward, backward = np.empty_like(factors), np.empty_like(factors)
    state = None
    for t, k in enumerate(alive):
        at = starts[:k] + t
        state = factors[at] if state is None else (state[:k] @ move) * factors[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((n, factors.shape[1]))
    for t in range(len(alive) - 1, -1, -1):
        at = starts[: alive[t]] + t
        backward[at] = state[: alive[t]]
        step = (state[: alive[t]] * factors[at]) @ move.T
        state[: alive[t]] = step / step.sum(axis=1, keepdims=True)
    return forward, factors, backward


def word_probabilities(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The probability of each language for each word; arguments as in :func:`forward_backward`."""
    forward, _, backward = forward_backward(scores, lengths, transitions)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def code_switched(words: Sequence[list[str]], labels: np.ndarray, count: int, rng: np.random.Generator
                  ) -> tuple[list[list[str]], list[np.ndarray]]:
    """Training sequences of one to three stretches, each from a random text, so that the
    model sees words of one language follow those of another."""
    texts, tags = [], []
    for _ in range(count):
        sequence, tag = [], []
        for i in rng.integers(0, len(words), rng.choice([1, 2, 3], p=[0.6, 0.25, 0.15])):
            size = int(rng.integers(4, 25))
            start = int(rng.integers(0, max(1, len(words[i]) - size + 1)))
            part = words[i][start : start + size]
            sequence += part
            tag += [labels[i]] * len(part)
        texts.append(sequence)
        tags.append(np.array(tag))
    return texts, tags


def fit_languages(texts: Sequence[str], languages: Sequence[str], sequences: int = 6000, least: int = 3,
                  steps: int = 60, seed: int = 7) -> LanguageModel:
    """Maximize the likelihood of the languages of ``texts`` over code-switched sequences of
    their words by gradient steps; features in fewer than ``least`` distinct words are dropped."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    words = [split_words(t) for t in texts]
    labels = np.array([names.index(x) for x in languages])
    usable = [i for i, w in enumerate(words) if w]
    seqs, tags = code_switched([words[i] for i in usable], labels[usable], sequences, rng) if usable else ([], [])
    order = sorted(range(len(seqs)), key=lambda i: -len(seqs[i]))
    lengths = np.array([len(seqs[i]) for i in order], np.int64)
    flat = [w for i in order for w in seqs[i]]
    model = LanguageModel(names, {}, np.zeros((0, len(names))), np.zeros((len(names), len(names))))
    if not flat or len(names) < 2:
        return model
    truth = np.concatenate([tags[i] for i in order])
    distinct = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    code = np.array([distinct[w] for w in flat])
    found = [features(w) for w in distinct]
    seen = Counter(f for fs in found for f in fs)
    model.index = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= least or f[0] == "=")}
    rows = np.array([i for i, fs in enumerate(found) for f in fs if f in model.index])
    cols = np.array([model.index[f] for fs in found for f in fs if f in model.index])
    size, k = len(model.index), len(names)
    w = np.zeros((size + k, k))
    momentum, spread = np.zeros_like(w), np.zeros_like(w)
    one_hot = np.eye(k)[truth]
    inner = np.ones(len(flat), bool)
    inner[np.cumsum(lengths) - lengths] = False
    second = np.flatnonzero(inner)
    for step in range(1, steps + 1):
        by_word = np.stack([np.bincount(rows, w[cols, j], len(distinct)) for j in range(k)], 1)
        scores, move = by_word[code], w[size:]
        forward, factors, backward = forward_backward(scores, lengths, move)
        p = forward * backward
        off = one_hot - p / p.sum(axis=1, keepdims=True)
        slope = np.zeros_like(w)
        per_word = np.stack([np.bincount(code, off[:, j], len(distinct)) for j in range(k)], 1)
        for j in range(k):
            slope[:size, j] = np.bincount(cols, per_word[rows, j], size)
        joint = forward[second - 1][:, :, None] * np.exp(move)[None] * (factors * backward)[second][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        slope[size:] = np.einsum("ni,nj->ij", one_hot[second - 1], one_hot[second]) - joint.sum(axis=0)
        slope = slope / len(flat) - 1e-6 * w
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        w += 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model.weights, model.transitions = w[:size], w[size:]
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, lang_pred, score and ``shares``, the mean probability
    of each language. A text that is null or has no letter is undetermined with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    k = len(model.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        stems = WordTable(model.emissions, 400_000)
        table = WordTable(lambda words: stems(list(map(bare, words))), 400_000)
        for batch in sized_batches(batches, column=1):
            texts = [table(split_words(t)) for t in batch.column(1).to_pylist()]
            order = sorted((i for i, t in enumerate(texts) if len(t)), key=lambda i: -len(texts[i]))
            shares = np.zeros((len(texts), k))
            if order and k:
                scores = np.concatenate([texts[i] for i in order])
                lengths = np.array([len(texts[i]) for i in order], np.int64)
                p = word_probabilities(scores[:, :k], lengths, model.transitions) * scores[:, k:]
                shares[order] = np.add.reduceat(p, np.cumsum(lengths) - lengths, axis=0)
            total = shares.sum(axis=1)
            shares[total > 0] /= total[total > 0, None]
            best = shares.argmax(axis=1) if k else np.zeros(len(texts), int)
            names = [model.languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.minimum(shares.max(axis=1, initial=0.0), 1.0)),
                 pa.array(list(shares), pa.list_(pa.float64()))],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, shares array<double>")


def label_languages(docs: DataFrame, most_texts: int = 400, most_words: int = 400) -> DataFrame:
    """Learn languages from ``docs`` (doc_id, text, lang) and predict that of every text.

    The fit sees at most about ``most_texts`` texts per language outside the held-out fold, and
    ``most_words`` words from the middle of each; the prediction reads whole texts.
    """
    known = docs.where(~held_out() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    words = F.split("text", r"[\x20\x09-\x0D]+")
    middle = F.greatest((F.size(words) - most_words) / 2, F.lit(0)).cast("int") + 1
    sample = sample_per_class(known, "lang", most_texts).select(
        "doc_id", "lang", F.array_join(F.slice(words, middle, most_words), " ").alias("text"))
    rows = sorted(sample.collect(), key=lambda r: (r["doc_id"], r["text"]))
    model = fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])
    return predict_languages(docs, model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    found = label_languages(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
