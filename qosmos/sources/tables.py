"""Parquet table access and the session settings the library relies on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``{tables_dir}/{name}.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's outputs under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (set by the cluster). Each call gets a
    new sub-folder, so a rerun never overwrites or deletes an earlier run's output.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder for its outputs")
    return os.path.join(base.rstrip("/"), "qosmos", name, uuid.uuid4().hex)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``), if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's files in the shared checkpoint folder.

    A session on a single machine that names none gets a temporary one; a cluster must name its own.
    """
    if checkpoint_dir(spark) is None and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="qosmos-"))
    return work_dir(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Writes an intermediate result that later steps read several times, and cuts its lineage.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so a lost
    executor does not force recomputing the whole pipeline. Without such a folder the
    result is persisted (memory, spilling to disk) and computed once; lost blocks are
    then recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession) is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    return df.checkpoint(eager=True)
