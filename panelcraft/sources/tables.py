"""Typed scans of the input tables and of the shared work folder."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcraft.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` with its declared schema.

    A declared schema keeps column types stable across landings and lets Catalyst prune
    columns and push filters into the Parquet scan.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def spread_scan(df: DataFrame) -> DataFrame:
    """A scan spread over at least as many partitions as the session has cores.

    A fact table landed as one file with one row group scans as a single split, so every
    per-row step before the first shuffle (parsing, filters, the map side of an aggregate)
    would run in one task. Spreading the rows round-robin first lets that work use every
    core. Scans that already have enough splits (many files, as on a cluster) are returned
    unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage and must be set. Only a local session
    without it (a test or a laptop run) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jroot = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jroot.get() if jroot.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="panelcraft-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the work root for one version of a written table.

    Version folders are named by UTC write time, then a random suffix, so they sort in the
    order they were made. A table is "replaced" by writing a new version; nothing earlier is
    removed, and readers take the newest complete version (:func:`latest_location`).
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{work_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def latest_location(spark: SparkSession, name: str) -> str | None:
    """The newest complete version folder of a table under the work root, or None."""
    return complete_version(spark, f"{work_root(spark)}/{name}")


def complete_version(spark: SparkSession, base: str) -> str | None:
    """The last subfolder of ``base`` by name that carries a ``_SUCCESS`` marker, or None."""
    if not path_exists(spark, base):
        return None
    fs, path = _file_system(spark, base)
    versions = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()), reverse=True)
    return next((f"{base}/{v}" for v in versions if path_exists(spark, f"{base}/{v}/_SUCCESS")), None)


def table_stamp(spark: SparkSession, folder: str, name: str) -> str:
    """Names, sizes and times of a table's files, which tell whether it was replaced."""
    fs, path = _file_system(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return " ".join(sorted(f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(path)))


def mark_complete(spark: SparkSession, root: str) -> None:
    """Mark a version folder that holds several tables as complete, after the last is written."""
    fs, path = _file_system(spark, f"{root}/_SUCCESS")
    fs.create(path, True).close()


def stored_name(name: str, folder: str) -> str:
    """The name of a stored table derived from the tables in ``folder``, so that versions made
    from different inputs do not replace each other."""
    return f"{name}/{re.sub(r'[^A-Za-z0-9.]+', '_', folder.rstrip('/')).strip('_')}"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))
