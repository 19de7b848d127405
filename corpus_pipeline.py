"""Turns a document table into packed training sequences: filter, deduplicate, decontaminate, pack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.llm.contamination import find_contamination
from qosmos.llm.exact_duplicates import exact_duplicates
from qosmos.llm.near_duplicates import near_duplicates
from qosmos.llm.packing import cut_documents, pack
from qosmos.llm.queries import SEQUENCE, tokenizer_file
from qosmos.llm.text import if_small, stored
from qosmos.llm.toxicity import fit_severity, score_severity
from qosmos.sources.tables import read_table


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in what ``rejected`` returns for them.

    Each row is judged on its own: if a doc_id is missing or repeated, rows are numbered
    in a stored copy, and the numbers stand for the doc_ids. An empty table stays empty.
    """
    def keep(rows: DataFrame) -> DataFrame:
        return rows.join(if_small(stored(rejected(rows).select("doc_id").distinct(), "dropped")), "doc_id", "left_anti")

    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return keep(docs).select(docs.columns)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("document")), "numbered")
    return keep(rows.withColumn("text", F.col("document.text"))).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the severity model takes for toxic; it learns from the labels of the corpus."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, lambda rows: score_severity(rows, model).where("toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of texts that are equal apart from white space."""
    return without(docs, lambda rows: exact_duplicates(rows).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most runs of five words."""
    return without(docs, lambda rows: near_duplicates(rows).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return without(docs, lambda rows: find_contamination(rows, benchmark).where("size(items) > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places what is left in training sequences."""
    return pack(cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=2, capacity=SEQUENCE), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each writes its result before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
