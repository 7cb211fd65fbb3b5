"""Periodic runs and repeated passages against plain searches over every place."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from panelcraft.llm import periodic_runs, repeated_text


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, trying every period."""
    codes, runs = np.unique(words, return_inverse=True)[1], {}
    for period in range(1, len(words) // 3 + 1):
        change = np.diff(np.concatenate([[0], codes[:-period] == codes[period:], [0]]).astype(int))
        for start, end in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
            if end - start + period >= max(24, 3 * period):
                runs.setdefault((int(start), int(end - start + period)), period)
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts() -> list[str | None]:
    rng, texts = random.Random(1), []
    for i in range(80):
        letters, words = "ab" if i % 2 else "abcd", []
        while len(words) < rng.randint(30, 600):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 40))] * rng.randint(1, 8)
        texts.append(" ".join(words))
    block = [rng.choice("abcdef") for _ in range(7001)]  # runs over several tiles
    return [*texts, " ".join(["q", *block * 5, "z"]), None, "", " \n", "one word " * 2, texts[0]]


def test_runs_equal_a_search_of_every_period(spark):
    rows = [(i, t, "mine") for i, t in enumerate(repetitive_texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words) if words else []
        assert [tuple(r) for r in found[i]["runs"] or []] == runs
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def unrepeated(rows: list[tuple[int, str | None]]) -> Counter:
    """Each document with the bytes that no earlier 100-byte string covers."""
    seen, kept = set(), {}
    for doc, text in sorted({(i, t or "") for i, t in rows}):
        data, covered = text.encode(), set()
        for start in range(len(data) - 99):
            passage = data[start : start + 100]
            if passage in seen:
                covered.update(range(start, start + 100))
            seen.add(passage)
        kept[doc, text] = bytes(b for k, b in enumerate(data) if k not in covered)
    return Counter((i, kept[i, t or ""]) for i, t in rows)


def test_repeated_passages_go_and_all_else_stays(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdefghij é") for _ in range(rng.randint(80, 400))) for _ in range(20)]
    part = lambda: rng.choice(passages)[rng.randint(0, 60):] if rng.random() < 0.5 else "".join(rng.choice("abc") for _ in range(rng.randint(0, 150)))
    texts = ["".join(part() for _ in range(rng.randint(0, 8))) for _ in range(150)]
    texts += ["a" * 1000, "ab" * 400, "a" * 99, "a" * 100, None, "", ("xyz" * 200)[:250] + "a" * 150]
    rows = list(enumerate(texts)) + [(0, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id bigint, text string, kept string").repartition(6)
    found = repeated_text.remove_repeated(docs).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in found) == unrepeated(rows)
    assert all(r["n_removed"] == r["n_bytes"] - len(r["kept"]) for r in found)
    assert repeated_text.remove_repeated(docs.limit(0)).count() == 0


@pytest.mark.parametrize("batches", [1, 7, 40])
def test_an_index_family_finds_all_but_the_first_place_of_a_string(batches):
    rng = np.random.default_rng(batches)
    suffixes = np.stack([rng.integers(0, 300, 2000), np.zeros(2000, int), rng.permutation(2000), *np.zeros((2, 2000), int), np.ones(2000, int)])
    family = repeated_text.IndexFamily()
    found = [x for part in np.array_split(suffixes, batches, axis=1) for x in family.add(part)]
    firsts = {suffixes[repeated_text.DOC][suffixes[repeated_text.CONTEXT] == c].min() for c in np.unique(suffixes[repeated_text.CONTEXT])}
    assert set(np.concatenate(found, axis=1)[repeated_text.DOC]) == set(range(2000)) - firsts
    sizes = [level.shape[1] for level in family.levels]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
