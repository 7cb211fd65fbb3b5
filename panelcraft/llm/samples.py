"""Bounded, reproducible samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id", of: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model learns from.

    The fold comes from a checksum of the id, so it is the same on every run. A row of null id
    is in no fold and counts as held out.
    """
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(of)) == fold, F.lit(True))


def sample_per_class(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """At most about ``most`` rows of each label value, chosen by a hash of ``key``.

    The share to keep comes from one count per label; rows of null label are left out. The
    hash makes the choice independent of partitions and order.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == value) & (place < min(1.0, most / n)))
    return rows.where(keep)
