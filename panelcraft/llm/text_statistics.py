"""Counts and shares that describe a text's form, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.samples import held_out, sample_per_class

#: Words per window when looking for repeated passages inside a text.
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What classifiers of text form look at; each is 0 for a text without words.
SHARES = ["symbol_share", "mark_share", "upper_share", "dup_line_share", "repeat_share", "same_word_share",
          "word_length", "marks_per_word", "log_words"]


def rows_after(values: Column | str, step: int) -> Column:
    """An array without its first ``step`` items."""
    return F.slice(values, step + 1, F.greatest(F.size(values), F.lit(1)))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with :data:`COUNTS` and :data:`SHARES` of ``text`` in place of the text; columns
    that already have such a name are replaced.

    Words are runs of anything but ASCII blanks; a null text has none. n_dup_lines counts
    lines with a word that equal an earlier line; n_repeat_words counts the words inside any
    window of :data:`WINDOW` words that occurs twice or more in the text. All of it is work on
    one row, so nothing is shuffled.
    """
    kept = F.struct(*[c for c in docs.columns if c not in ("text", *COUNTS, *SHARES)]).alias("kept")
    text = F.coalesce("text", F.lit(""))
    d = docs.select(
        kept,
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        *[F.length(F.regexp_replace(text, f"[^{kind}]+", F.lit(""))).cast("bigint").alias(name)
          for name, kind in (("n_symbols", r"#*$%&|<>"), ("_marks", r"\p{P}\p{S}"), ("_upper", r"\p{Lu}"))],
    )
    pair = lambda a, b: F.xxhash64(a, b)
    d = d.withColumn("_h1", F.transform("_words", lambda w: F.xxhash64(w)))
    d = d.withColumn("_h2", F.zip_with("_h1", rows_after("_h1", 1), pair))
    d = d.withColumn("_h4", F.zip_with("_h2", rows_after("_h2", 2), pair))
    d = d.withColumn("_windows", F.slice(F.zip_with("_h4", rows_after("_h4", 4), pair), 1,
                                         F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))))
    # most texts repeat no window; only the others are sorted
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    d = d.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = lambda x, i: F.when((x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"]), x["i"])
    d = d.withColumn("_at", F.sort_array(F.array_compact(F.transform("_sorted", twice))))
    gaps = F.zip_with("_at", rows_after("_at", 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    d = d.select(
        "kept", "n_symbols", "_marks", "_upper",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return d.select(
        "kept.*", *COUNTS,
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_marks", "word_chars").alias("mark_share"),
        share("_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        (F.lit(1.0) - F.when(F.col("n_words") > 0, F.col("_distinct") / F.col("n_words")).otherwise(F.lit(1.0))).alias("same_word_share"),
        share("word_chars", "n_words").alias("word_length"),
        share("_marks", "n_words").alias("marks_per_word"),
        F.log1p(F.col("n_words")).alias("log_words"),
    )


def where_judged(docs: DataFrame, verdict: Column) -> DataFrame:
    """Rows of ``docs`` that meet ``verdict``, a condition on columns built from text statistics.

    Spark would copy the whole expression behind each column into the filter, once per use, which
    multiplies with every step. It moves no filter below a column that depends on the partition.
    """
    return docs.withColumn("_part", F.spark_partition_id()).where((F.col("_part") >= 0) & verdict).drop("_part")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Statistics and ``label`` of at most about ``most`` documents per label value.

    The sample is drawn from the labels outside the held-out fold, so only its few documents are
    described; a document with several labels has the least. ``docs`` needs doc_id and text.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias(label))
    chosen = sample_per_class(known.where(~held_out()), label, most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumnRenamed(label, "_label")), "doc_id")
    return with_text_statistics(texts).withColumnRenamed("_label", label)
