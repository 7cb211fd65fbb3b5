"""From raw documents to packed training sequences.

Each stage works on what the one before it kept; :func:`run` writes every result to the shared
folder and reads it back, so a stage can lose executors without repeating earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.quality_ranking import score_documents
from panelcraft.llm.quality_rules import judge_documents
from panelcraft.llm.sequence_packing import pack_documents
from panelcraft.llm.similarity_join import without_near_copies
from panelcraft.llm.source_mixing import mixed_texts
from panelcraft.llm.text_statistics import where_judged
from panelcraft.operators.store import write_and_read
from panelcraft.sources.tables import read_table


def rank_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking scores too low."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scored = score_documents(rows, read_table(spark, sf_dir, "labels"))
    return where_judged(scored, F.col("predicted") == 1).select("document.*")


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned rules reject.

    The rules are learned from all labelled documents of the folder: few of those to reject are
    left in ``docs``.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    judged = judge_documents(rows, read_table(spark, sf_dir, "labels"), examples=read_table(spark, sf_dir, "documents"))
    return where_judged(judged, F.col("kept")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut sources to their target shares."""
    return mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all texts into sequences.

    Executors that ran the earlier stages have little memory left, so tokenizers remember fewer words.
    """
    return pack_documents(docs, known_words=400_000)


STAGES = [
    ("quality_classifier", rank_quality),
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
