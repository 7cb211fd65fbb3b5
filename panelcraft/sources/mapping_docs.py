"""Mapping documents (.docx bytes) and the label-to-code pairs they list.

A .docx file is a zip archive; its body lives in ``word/document.xml``. Spark has no zip
reader for binary columns, so paragraphs are extracted by ``mapInPandas`` with the standard
library on the executors, one document at a time; everything after that (stop headings,
code extraction, label keys, distinct pairs) is column expressions.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import label_key

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
PARAGRAPH_SCHEMA = "doc_id bigint, path string, para_no int, text string"

# Headings after which a document no longer lists mappings (compared lower-cased, trimmed).
STOP_HEADINGS = ["main industries", "subsectors", "subsectors with multiple ids"]
# Paragraph openings that are not mappings (compared lower-cased).
SKIP_PREFIXES = ["ces codes and sectors", "question:"]
# Notes that a line cannot be split (compared lower-cased).
SKIP_CONTAINS = ["can't split", "cant split"]


def body_blocks(content: bytes) -> Iterator[tuple[str, str]]:
    """Tag and text of each block that stands directly in the body, as the parser closes it.

    A block's XML is dropped once it is read, so memory follows the longest block.
    """
    above, runs = [], []
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open("word/document.xml") as xml:
        for event, node in ElementTree.iterparse(xml, events=("start", "end")):
            if event == "start":
                above.append(node.tag)
                continue
            above.pop()
            if node.tag == f"{_W}t":
                runs.append(node.text or "")
            elif above[-1:] == [f"{_W}body"]:
                yield node.tag, "".join(runs).strip()
                runs.clear()
                node.clear()


def _paragraph_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for doc_id, path, content in zip(b["doc_id"], b["path"], b["content"]):
            try:
                paras = [text for tag, text in body_blocks(bytes(content)) if tag == f"{_W}p" and text]
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
                paras = []
            rows.extend((int(doc_id), path, i, t) for i, t in enumerate(paras, start=1))
        yield pd.DataFrame(rows, columns=["doc_id", "path", "para_no", "text"]).astype({"para_no": "int32"})


def extract_mapping_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, path, para_no, text): non-empty body paragraphs of each document, in order."""
    return docs.select("doc_id", "path", "content").mapInPandas(_paragraph_batches, PARAGRAPH_SCHEMA)


def extract_code_mappings(paragraphs: DataFrame) -> DataFrame:
    """Distinct (label_key, 8-digit code) pairs with a flag for starred codes.

    Per document only paragraphs before the first stop heading count; title, question and
    can't-split lines are skipped. The label is the text before the first code.
    """
    low = F.lower(F.trim("text"))
    is_stop = low.isin(*STOP_HEADINGS)
    stop = F.min(F.when(is_stop, F.col("para_no"))).over(Window.partitionBy("doc_id"))
    p = paragraphs.withColumn("stop_at", stop)
    p = p.where(F.col("stop_at").isNull() | (F.col("para_no") < F.col("stop_at")))
    skip = F.lit(False)
    for s in SKIP_PREFIXES:
        skip = skip | F.lower("text").startswith(s)
    for s in SKIP_CONTAINS:
        skip = skip | F.lower("text").contains(s)
    p = p.where(~skip)
    first = F.regexp_instr(F.col("text"), F.lit("\\b[0-9]{8}"))
    label = F.regexp_replace(F.substring(F.col("text"), F.lit(1), first - 1), "^\\s+|[\\s\\-\\u2013\\u2014]+$", "")
    label = F.regexp_replace(label, "[\\s\\-\\u2013\\u2014]+$", "")
    p = p.where(first > 0).withColumn("label", F.trim(label)).where(F.col("label") != "")
    codes = F.regexp_extract_all(F.col("text"), F.lit("\\b([0-9]{8}\\*?)"), 1)
    e = p.select(label_key("label").alias("label_key"), F.explode(codes).alias("c"))
    return e.groupBy("label_key", F.substring("c", 1, 8).alias("code")).agg(
        F.max(F.col("c").endswith("*")).alias("flagged")
    )
