"""Operators over whole corpora: near copies, fingerprints, mixing, token files and packing."""

from __future__ import annotations

import functools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcraft.llm import fingerprints, sequence_packing, similarity_join, source_mixing, token_files
from panelcraft.llm.tokens import END_ID, WordTokenizer, default_tokenizer


def corpus(seed: int = 1) -> list[tuple[int, str | None, str | None]]:
    """Texts with near and exact copies, and odd rows: nulls, blanks and repeated rows."""
    rng, rows = random.Random(seed), []
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(30, 200))]
        for copy in range(rng.choice([1, 1, 2, 5])):
            edited = list(words)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = f"new{rng.randrange(99)}"
            rows.append((len(rows), " ".join(edited), f"s{i % 3}"))
    rows += [(len(rows) + k, t, None) for k, t in enumerate([None, "", "two words", "two words", "  two\nwords "])]
    return rows + [rows[0], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id bigint, text string, source string")


def test_classes_and_links_equal_a_comparison_of_all_pairs(docs):
    rows = corpus()
    shingles = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for _, t, _ in rows]
    linked = defaultdict(set)
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                linked[i].add(j)
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in linked[i])]) for i in range(len(rows))]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    expected = sorted((rows[i][0], least[root[i]], len(linked[i])) for i in range(len(rows)))
    got = similarity_join.similar_documents(docs.select("doc_id", "text")).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == expected


def test_a_large_group_of_one_field_variants_is_one_class(spark):
    rng = random.Random(1)
    letter = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = [(i, " ".join([*letter[:70], f"name1x{i}", *letter[70:]])) for i in range(120)]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), most=20)
    assert {(r["class_id"], r["n_links"]) for r in found.collect()} == {(0, 119)}


def test_sketches_of_contained_texts_are_alike():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        whole = np.unique(rng.integers(0, 2**32, 400, np.uint32))
        part = np.sort(rng.permutation(whole)[: math.ceil(0.8 * len(whole))])
        sketches = [s[: similarity_join.SKETCH] for s in (whole, part)]
        assert similarity_join.alike(sketches, similarity_join.SKETCH_LIKE)[0, 1]


def test_one_document_of_each_class_stays(docs):
    kept = similarity_join.without_near_copies(docs)
    classes = similarity_join.similar_documents(docs.select("doc_id", "text")).select("class_id").distinct()
    assert kept.columns == docs.columns and kept.count() == classes.count()
    assert similarity_join.without_near_copies(docs.limit(0)).count() == 0


def test_search_finds_all_fingerprints_in_the_radius(spark):
    rng = random.Random(2)
    marks = [rng.getrandbits(128) for _ in range(30)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(128), k)) for m in marks for k in (1, 3, 4)]
    table = spark.createDataFrame([(f"{m:032x}",) for m in marks], "fingerprint string")
    got = {(r["query"], r["found"]): r["bits"] for r in fingerprints.within_radius(table, table, 3).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}"): (a ^ b).bit_count() for a in marks for b in marks if (a ^ b).bit_count() <= 3}


def test_edited_copies_are_counted(spark):
    rng, rows = random.Random(3), []
    for i in range(20):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        changed = list(words)
        for k in rng.sample(range(200), 4):
            changed[k] = "new"
        rows += [(4 * i + k, " ".join(w)) for k, w in enumerate([words, words, changed, words[:165]])]
    made = fingerprints.with_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string"), {"text": "fingerprint"})
    near = fingerprints.near_counts(made, F.col("doc_id") % 4 == 0).collect()
    assert [r["near_documents"] for r in near] == [4] * 20


def test_copied_blocks_of_fingerprints_are_never_broadcast(spark):
    marks = spark.range(400).select(F.col("id").alias("doc_id"), F.md5(F.col("id").cast("string")).alias("fingerprint"))
    near = fingerprints.near_counts(marks, F.col("doc_id") % 4 == 0, rows=20)
    assert [r["near_documents"] for r in near.collect()] == [1] * 100
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_small_edits_change_few_bits(spark):
    words = [f"w{i}" for i in range(300)]
    other = " ".join(f"v{i}" for i in range(300))
    rows = [(" ".join(words), " ".join(words[:-3])), (" ".join(words), other), (None, "")]
    made = fingerprints.with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"})
    near, far, empty = [r[0] for r in made.select(fingerprints.likeness("x", "y")).collect()]
    assert near > 0.9 and far < 0.75 and empty == 1


def test_mix_meets_its_targets_and_repeats_itself(spark, docs):
    sized = docs.select("doc_id", "source", source_mixing.word_count().alias("size"))
    mix = lambda: source_mixing.mix_sources(sized, block_words=16).drop("takes").collect()
    first = mix()
    assert sorted(first, key=str) == sorted(mix(), key=str) and len(first) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in first)
    taken, target = defaultdict(int), {}
    for r in first:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)


def test_small_sources_meet_their_targets_and_a_seed_only_moves_shards(spark):
    sized = spark.createDataFrame([(1, "a", 100), (2, "b", 50), (3, "c", 30), (4, "c", 10), (5, "d", 1300), (6, None, 0)],
                                  "doc_id bigint, source string, size bigint")
    def mix(seed):
        return source_mixing.mix_sources(sized, slots_per_shard=2, seed=seed).orderBy("doc_id").collect()
    by_source = lambda rows, column: [sum(r[column] for r in rows if r["source"] == s) for s in "abcd"]
    first, second = mix(1), mix(2)
    targets = source_mixing.share_out([100, 50, 40, 1300, 0], [1, 2, 3, 1, 2])
    assert by_source(first, "taken") == by_source(second, "taken") == [round(t) for t in targets[:4]]
    shards = lambda rows: [[t["shard"] for t in r["takes"]] for r in rows]
    assert shards(first) != shards(second) and first[5]["taken"] == 0


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutations_can_be_taken_back(n):
    mixed = source_mixing.permuted(np.arange(n), n, 9)
    assert sorted(mixed) == list(range(n))
    assert source_mixing.permuted(mixed, n, 9, back=True).tolist() == list(range(n))


def test_shards_use_every_slot_once():
    slots, shards = [700, 0, 5, 2500], 1300
    place = np.zeros(4, np.int64)
    for shard in range(shards):
        here, before = source_mixing.shard_draw(slots, shards, shard, 3)
        assert (before == place).all() and (here >= 0).all()
        place += here
    assert place.tolist() == slots


def test_mixed_texts_hold_the_words_of_the_mix(spark, docs):
    """Column names that the mixing itself might use come back as they were."""
    named = docs.withColumn("key", F.col("doc_id") + 1).withColumn("takes", F.lit("t")).withColumn("n_chars", F.length("text"))
    out = source_mixing.mixed_texts(named, block_words=16, slots_per_shard=8)
    assert out.columns == named.columns
    rows, texts = out.collect(), {i: t for i, t, _ in corpus()}
    taken = source_mixing.mix_sources(
        docs.select("doc_id", "source", source_mixing.word_count().alias("size")), block_words=16, slots_per_shard=8)
    want = {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    got = defaultdict(int)
    for r in rows:
        assert r["key"] == r["doc_id"] + 1 and r["takes"] == "t" and r["n_chars"] == len(r["text"])
        assert r["text"] == texts[r["doc_id"]] or set(r["text"].split()) <= set(texts[r["doc_id"]].split())
        got[r["source"]] += len(r["text"].split())
    assert got == {s: n for s, n in want.items() if n}
    assert source_mixing.mixed_texts(named.limit(0)).count() == 0


def test_shares_stop_at_three_times_a_source():
    assert source_mixing.share_out([10, 90], [3, 1]) == [30, 70]
    assert source_mixing.share_out([], []) == []


@functools.lru_cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def expected_ids(text: str | None) -> list[int]:
    return [*library_tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]


def test_ids_by_word_equal_those_of_whole_texts(spark, small):
    """Also for made-up strings of marks, accents and odd letters, and while words are forgotten."""
    rng, tokenizer = random.Random(1), WordTokenizer(default_tokenizer(), limit=500)
    letters = "aAbİıßéÉ.,|-'0９ \n\t\u00a0\u0301\u0307#&😀ΣςǅᾈＡ中"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    texts += [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts.append("BİRİNCİ. BİRİNCİ, birinci.")
    for i in range(0, len(texts), 40):
        part = texts[i : i + 40]
        assert [ids.tolist() for ids in tokenizer.ids(part)] == [expected_ids(t) for t in part]


def test_token_files_are_read_back_in_order(spark, docs, tmp_path):
    files = token_files.write_sequences(docs, str(tmp_path / "tokens"), default_tokenizer(), length=64, docs_per_file=40)
    got = [(d, ids.tolist()) for f in files.orderBy("file").collect() for d, ids in token_files.read_file(f["path"])]
    rows = sorted(corpus(), key=lambda r: (r[0], r[1] or ""))
    assert got == [(i, expected_ids(t)) for i, t, _ in rows]
    starts = [r["start"] for r in token_files.read_documents(files).orderBy("file", "position").collect()]
    assert starts == [sum(len(ids) for _, ids in got[:k]) for k in range(len(got))]


def test_sequences_are_filled_without_gaps(spark, docs):
    placed = sequence_packing.pack_documents(docs, capacity=128).collect()
    assert sum(r["length"] for r in placed) == sum(len(expected_ids(t)) for _, t, _ in corpus())
    sequences = defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert sequence_packing.pack_documents(docs.limit(0)).count() == 0


def test_the_fullest_bin_closes_first():
    bins = sequence_packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(2) == (1, 7)  # bin 2 had the least room and was closed


def test_few_open_bins_leave_little_room():
    rng, bins = random.Random(4), sequence_packing.OpenBins(4096, 64)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20_000)]
    for length in lengths:
        bins.place(length)
        assert bins.count <= 64
    assert sum(lengths) >= 0.98 * 4096 * bins.made
