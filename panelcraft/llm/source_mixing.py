"""Mix sources to target weights.

The words of each source, documents in a fixed pseudorandom order, form one long stream that
is cut into blocks of equal length. The mix is a row of slots, dealt in shards; each shard
draws how many slots every source gets, and a source's slots run through a pseudorandom
permutation of its block numbers, once per pass; its last slot takes only the words still missing.
Slots and blocks meet in a join on the block number, so a source that holds a third of all words
spreads over its blocks like any other. The mix is delivered shard by shard.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.words import WORD_SQL, scramble
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: So many neighbouring shards together hold every source's exact share; each shard draws its own.
SHARDS_PER_GROUP = 512


def word_count(text: str = "text"):
    """Words of a text column; 0 for null."""
    return F.coalesce(F.expr(f"regexp_count({text}, '{WORD_SQL}')"), F.lit(0)).cast("bigint")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Targets that sum to all sizes, by weight, none above ``most`` times its source's size.

    What a capped source cannot take goes to the others by weight until no target is above.
    """
    total, size, weight = float(sum(sizes)), np.array(sizes, float), np.array(weights, float)
    target, open_ = np.zeros(len(size)), np.ones(len(size), bool)
    while open_.any():
        left = total - target[~open_].sum()
        target[open_] = left * weight[open_] / weight[open_].sum()
        above = open_ & (target > most * size)
        if not above.any():
            break
        target[above] = most * size[above]
        open_ &= ~above
    return target.tolist()


def permuted(numbers: np.ndarray, n: int, key: int, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 applied to ``numbers``, or taken ``back``: a keyed Feistel
    network over the next even number of bits, walked until the value lies below ``n``."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), numbers.astype(np.uint64)
    salts = [scramble(np.array([np.uint64((key * 4 + turn) & (2**64 - 1))])) for turn in range(4)]
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for salt in reversed(salts) if back else salts:
            if back:
                left, right = right ^ (scramble(left ^ salt) & mask), left
            else:
                left, right = right, left ^ (scramble(right ^ salt) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= n
    return out.astype(np.int64)


def pass_key(seed: int, stream: int, turn: int) -> int:
    """The key of the permutation that one pass over a source follows."""
    return (seed << 40) + (stream << 8) + turn


def slots_for(words: int, size: int, block_words: int, stream: int, seed: int) -> tuple[int, int]:
    """How many slots a source of ``size`` words needs to give exactly ``words``, and how many words
    the last one takes. The source's last block may be short, so its place in the pass matters."""
    if not words or not size:
        return 0, 0
    blocks = math.ceil(size / block_words)
    turn, rest = divmod(words - 1, size)
    missing = blocks * block_words - size
    short = int(permuted(np.array([blocks - 1]), blocks, pass_key(seed, stream, turn), back=True)[0])
    count = math.ceil((rest + 1) / block_words)
    if short < count:
        count = math.ceil((rest + 1 + missing) / block_words)
    earlier = (count - 1) * block_words - (missing if short < count - 1 else 0)
    return turn * blocks + count, rest + 1 - earlier


def shard_draw(slots: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Source counts of one output shard and, per source, the slots of all shards before it.

    The counts are multinomial draws given that the shards of a group together use each source's
    share exactly. They come from halving the group down to ``shard``, with a random stream per
    range, so every shard finds its own draw and place without the others.
    """
    low = shard - shard % SHARDS_PER_GROUP
    high = min(shards, low + SHARDS_PER_GROUP)
    before = np.array([n * low // shards for n in slots], np.int64)
    here = np.array([n * high // shards for n in slots], np.int64) - before
    while high - low > 1:
        middle = (low + high) // 2
        share = int(here.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(here, share, method="marginals")
        if shard < middle:
            here, high = left, middle
        else:
            here, before, low = here - left, before + left, middle
    return here, before


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, block_words: int = 128,
                slots_per_shard: int = 1024, docs_per_bucket: int = 2000, seed: int = 7) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` has doc_id, source and size (words, not null); other columns are carried along,
    so keep them small. Sources in code point order, null last, weigh ``weights`` in turn and
    share the sum of all sizes (:func:`share_out`), to the word. Adds source_size, target, taken
    (repeats counted; at most ``most`` times the size) and ``takes``: which words of the document
    each pass over its source takes and where they stand in the mix, as (turn, low, high, shard,
    place). Documents without words are kept with nothing taken. Equal inputs give equal mixes;
    another ``seed`` gives other shards of the same shares. The driver holds one row per source,
    as it holds the weights.
    """
    spark = docs.sparkSession
    docs = write_and_read(spark, docs, "mixing_sizes")
    found = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    sizes = [r["size"] for r in found]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    blocks = [math.ceil(s / block_words) for s in sizes]
    needed = [slots_for(round(t), s, block_words, i, seed) for i, (t, s) in enumerate(zip(targets, sizes))]
    slots = [count for count, _ in needed]
    rows = [(i, r["source"], r["size"], t, max(1, math.ceil(r["n"] / docs_per_bucket)))
            for i, (r, t) in enumerate(zip(found, targets))]
    sources = spark.createDataFrame(
        rows, "stream int, source string, source_size bigint, target double, buckets bigint")

    keyed = docs.join(F.broadcast(sources.withColumnRenamed("source", "_source")),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "buckets")).drop("buckets")
    offsets = keyed.groupBy("stream", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "offset", F.coalesce(F.sum("words").over(
            Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    order = Window.partitionBy("stream", "bucket").orderBy(*[c for c in ("doc_id", *sorted(set(docs.columns) - {"doc_id"}))])
    placed = keyed.withColumn("row", F.row_number().over(order)).withColumn(
        "inside", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = placed.join(offsets.drop("words"), ["stream", "bucket"]).withColumn("begin", F.col("offset") + F.col("inside"))
    width = F.lit(block_words)
    reach = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("begin") / width),
                                                 F.floor((F.col("begin") + F.col("size") - 1) / width)))
    parts = placed.drop("offset", "inside").withColumn("block", F.explode_outer(reach))
    parts = parts.withColumn("low", F.greatest(F.col("block") * width - F.col("begin"), F.lit(0))).withColumn(
        "high", F.least((F.col("block") + 1) * width - F.col("begin"), F.col("size")))

    shards = max(1, math.ceil(sum(slots) / slots_per_shard))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"].tolist():
                counts, before = shard_draw(slots, shards, shard, seed)
                places = np.random.default_rng((seed, shard)).permutation(int(counts.sum()))
                for i in np.flatnonzero(counts).tolist():
                    slot = before[i] + np.arange(counts[i])
                    place, places = places[: len(slot)], places[len(slot) :]
                    turn = slot // blocks[i]
                    words = np.where(slot == slots[i] - 1, needed[i][1], block_words)
                    for t in np.unique(turn).tolist():
                        own = turn == t
                        block = permuted(slot[own] % blocks[i], blocks[i], pass_key(seed, i, t))
                        yield pd.DataFrame({"stream": i, "turn": t, "block": block, "words": words[own], "shard": shard, "place": place[own]})

    drawn = spark.range(shards).mapInPandas(deal, "stream int, turn int, block bigint, words bigint, shard bigint, place int")
    keys = [c for c in placed.columns if c not in ("offset", "inside", "begin")]
    till = F.least("high", F.col("block") * width + F.col("words") - F.col("begin"))
    taken = F.when(F.col("turn").isNotNull() & (till > F.col("low")), F.struct("turn", "low", till.alias("high"), "shard", "place"))
    return (
        parts.join(drawn.hint("merge"), ["stream", "block"], "left")
        .withColumn("take", taken)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(F.col("take.high") - F.col("take.low")), F.lit(0)).alias("taken"),
             F.sort_array(F.collect_list("take")).alias("takes"))
        .drop("stream", "bucket", "row")
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row per document and pass that takes
    any of it, holding the words taken with the white space between them.

    Every partition holds whole shards, one after the other; a row stands where the first of its
    words was dealt. Rows equal in doc_id, source and text count as one document as often as they
    occur. Documents without words (null, empty or blank texts) are in no pass and drop out. An
    empty table gives no rows.
    """
    keyed = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "source", "text").alias("key"), F.struct("*").alias("document"))
    mix = mix_sources(keyed.select("doc_id", "source", word_count().alias("size"), "key"), **options)
    takes = mix.where("taken > 0").groupBy("key").agg(F.flatten(F.collect_list("takes")).alias("takes"))
    whole = keyed.groupBy("key").agg(F.first("document").alias("document"))

    @F.pandas_udf("array<struct<shard: bigint, place: int, text: string>>")
    def cut(texts: pd.Series, all_takes: pd.Series) -> pd.Series:
        return pd.Series([taken_texts(text, takes) for text, takes in zip(texts, all_takes)])

    rows = whole.join(takes, "key").select("document", F.explode(cut("document.text", "takes")).alias("part"))
    rows = rows.repartition("part.shard").sortWithinPartitions("part.shard", "part.place")
    own = {"text": F.col("part.text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.length("part.text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[own.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def taken_texts(text: str, takes: Sequence) -> list[dict]:
    """The text of each pass and its first shard and place: the whole text where a pass takes all of
    it, else the words taken, runs of neighbours with the white space between them and other runs
    after a line feed."""
    spans, passes = [m.span() for m in WORD.finditer(text)], {}
    for take in takes:
        passes.setdefault(take["turn"], []).append(take)
    out = []
    for _, own in sorted(passes.items()):
        shard, place = min((take["shard"], take["place"]) for take in own)
        repeats, rest = divmod(sum(take["high"] - take["low"] for take in own), len(spans))
        if not rest:
            out += [{"shard": shard, "place": place, "text": text}] * repeats
            continue
        runs: list[list[int]] = []
        for low, high in sorted((take["low"], take["high"]) for take in own):
            if runs and runs[-1][1] == low:
                runs[-1][1] = high
            else:
                runs.append([low, high])
        cut = "\n".join(text[spans[low][0] : spans[high - 1][1]] for low, high in runs)
        out.append({"shard": shard, "place": place, "text": cut})
    return out


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, and the shards they go to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken",
                                    F.array_distinct("takes.shard").alias("shards"))
