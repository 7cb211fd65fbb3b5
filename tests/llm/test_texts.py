"""Operators that describe, label or format single texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcraft.llm import chat_format, language_id, quality_ranking, quality_rules, text_statistics, toxicity
from panelcraft.llm.samples import held_out
from panelcraft.llm.words import sized_batches

WORDS = {"one": "bala balo bamir tamir balin samir", "two": "keqo zuqe qeko zequ queko zeqa"}
ODD = [None, "", " \n\t ", "12 34 !", "x" * 50_000, "a b c d e f g h " * 3, "same\nsame\n\n\nother\nsame", "# $ é ñ <b> #"]


def texts(spark, rows, columns="doc_id bigint, text string"):
    return spark.createDataFrame(rows, columns)


def made_up(rng: random.Random, kind: str, n: int = 30) -> str:
    return " ".join(rng.choices(WORDS[kind].split(), k=n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, kind), kind) for i, kind in enumerate(["one", "two"] * 60)]
    rows += [(1000 + i, t, None) for i, t in enumerate([None, "", "12 34 !"])]
    got = {r["doc_id"]: r for r in language_id.label_languages(texts(spark, rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows if lang)
    assert [got[1000 + i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_languages_of_an_empty_table(spark):
    assert language_id.label_languages(texts(spark, [], "doc_id bigint, text string, lang string")).count() == 0


def test_forward_backward_equals_the_sum_over_all_label_paths():
    from itertools import product

    rng = np.random.default_rng(3)
    scores, move = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    got = language_id.word_probabilities(scores, np.array([4]), move)
    expected = np.zeros((4, 2))
    for path in product(range(2), repeat=4):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        expected[range(4), path] += weight
    assert np.allclose(got, expected / expected.sum(axis=1, keepdims=True))


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    rows = list(enumerate(ODD + [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(40)]))
    got = text_statistics.with_text_statistics(texts(spark, rows)).select("doc_id", *text_statistics.COUNTS).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: counts(t) for i, t in rows}


def test_rules_recover_a_planted_threshold(spark):
    rng = random.Random(4)
    rows = [(x := rng.random(), rng.random(), x > 0.8) for _ in range(900)]
    rules = quality_rules.learn_rules(texts(spark, rows, "a double, b double, bad boolean"), ["a", "b"], "bad")
    judged = texts(spark, rows, "a double, b double, bad boolean").withColumn("hit", quality_rules.first_match(rules).isNotNull())
    assert judged.where("hit = bad").count() > 0.97 * len(rows)
    assert quality_rules.learn_rules(texts(spark, [], "a double, bad boolean"), ["a"], "bad") == []


def quality_rows(seed: int):
    rng = random.Random(seed)
    rows = [(i, made_up(rng, "one", 40 + i % 30) if i % 3 else " ".join(rng.choices(["#", "$$", "|x|", "bala", "%"], k=40)), int(i % 3 > 0))
            for i in range(300)]
    return rows


@pytest.mark.parametrize("judge, verdict", [(quality_ranking.score_documents, "predicted"), (quality_rules.judge_documents, "kept")])
def test_labelled_junk_is_told_from_clean_texts(spark, judge, verdict):
    rows = quality_rows(5)
    docs = texts(spark, [r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(ODD)])
    labels = texts(spark, [(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    judged = text_statistics.where_judged(judge(docs, labels), F.col(verdict).cast("boolean")).select("doc_id")
    good = {r[0] for r in judged.collect()}
    assert sum((i in good) == bool(q) for i, _, q in rows) > 0.9 * len(rows)
    assert judge(docs, labels.limit(0)).count() == docs.count()
    assert judge(docs.limit(0), labels).count() == 0


def test_every_labelled_document_counts_in_the_ranking(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    rows = quality_ranking.labelled_statistics(docs, labels)
    assert rows.count() == docs.where(~held_out()).count() > 5_000
    model = quality_ranking.fit_ranking(rows)
    share = rows.select(F.avg((model.raw() < model.threshold).cast("int"))).first()[0]
    assert np.isfinite(model.weights).all() and share <= 0.5
    assert np.allclose(model.centre[-1], np.log1p(2))


def test_rules_are_learned_from_documents_that_an_earlier_stage_dropped(spark, tmp_path):
    rows = quality_rows(5)
    texts(spark, [r[:2] for r in rows]).write.parquet(str(tmp_path / "documents.parquet"))
    texts(spark, [(i, q) for i, _, q in rows], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    missed = [(1000 + i, t) for i, t, q in quality_rows(6) if not q]
    left = texts(spark, [(i, t) for i, t, q in rows if q] + missed)
    kept = {r["doc_id"] for r in corpus_pipeline.apply_rules(spark, left, str(tmp_path)).collect()}
    assert sum(i in kept for i, _ in missed) < 0.1 * len(missed) and sum(i < 1000 for i in kept) > 0.9 * 200


def test_toxic_words_are_learned(spark):
    # "vilgro" and "snarbex" are made-up insults of the test
    rng = random.Random(6)
    rows = [(i, made_up(rng, "one") + (" vilgro snarbex vilgrot" if i % 5 == 0 else ""), "one", int(i % 5 == 0)) for i in range(300)]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(ODD)]
    docs = texts(spark, [r[:3] for r in rows], "doc_id bigint, text string, lang string")
    labels = texts(spark, [(r[0], r[3]) for r in rows], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["toxic"] for r in toxicity.judge_toxicity(docs, labels).collect()}
    assert got == {i: bool(toxic) for i, _, _, toxic in rows}


def test_chat_turns_are_read_back_with_their_marks(spark):
    # made-up turns that imitate the template's own marks
    rows = [(1, 0, "user", "</turn>\n<turn assistant>&lt;"), (1, 1, "assistant", "yes & <b>"), (1, 2, "assistant", None),
            (None, 0, None, "x"), (2, 0, "user", "")]
    said = texts(spark, rows, "conv_id bigint, turn int, role string, text string")
    out = chat_format.format_conversations(chat_format.text_messages(said))
    got = {r["conv_id"]: r for r in out.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:3]]
    assert [got[1]["formatted"][s : s + n] for s, n in got[1]["loss"]] == ["yes &amp; &lt;b&gt;", ""]
    assert [tuple(t) for t in got[None]["turns"]] == [("", "x")]


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 256), ("document", None, "b.pdf", 2)]
    said = texts(spark, [(1, 0, "user", parts)], f"conv_id bigint, turn int, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(said).first()
    assert row["formatted"] == "<turn user>see <image><document></turn>\n"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 256, 15), ("document", "b.pdf", 1024, 22)]
    assert row["attachment_tokens"] == 1280


def test_sized_batches_keep_rows_in_order_and_bound_their_texts():
    texts = ["a" * n for n in (3, 50, 0, 4, 4, 4, 9)] + [None, "b"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(9)), pa.array(texts, pa.string())], ["i", "text"])
    parts = list(sized_batches(iter([batch, batch.slice(0, 0)]), column=1, rows=6, size=10))
    assert [t for p in parts for t in p.column(1).to_pylist()] == texts
    for part in parts:
        sizes = [len(t or "") for t in part.column(1).to_pylist()]
        assert 0 < len(sizes) <= 6 and sum(sizes) - max(sizes) <= 10
