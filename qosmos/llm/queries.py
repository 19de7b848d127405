"""Corpus jobs: each takes the session and the folder with the Parquet tables and returns one table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.llm.contamination import find_contamination
from qosmos.llm.exact_duplicates import exact_duplicates
from qosmos.llm.near_duplicates import near_duplicates
from qosmos.llm.packing import cut_documents, pack
from qosmos.llm.passages import repeated_passages
from qosmos.llm.quality import fit_quality, judge_quality
from qosmos.llm.secrets import BASE_RULES, find_secrets
from qosmos.llm.tokens import token_files
from qosmos.llm.toxicity import fit_severity, score_severity
from qosmos.llm.vector_codes import compress
from qosmos.llm.web_pages import extract_pages
from qosmos.sources.tables import read_table

#: Length of a training sequence in tokens.
SEQUENCE = 1024


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passage_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs that stand in several documents, with their places and the occurrence that stays."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents: counts of the base kinds, a checksum of their spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the number of words and items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token files of the corpus and returns where each document's ids start, with a checksum."""
    return token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=1)


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts apart from white space, and which of them stays."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most pairs of neighbouring words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in documents, by a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score_severity(docs, fit_severity(docs, read_table(spark, tables_dir, "labels")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of web pages."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack(cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end=2, capacity=SEQUENCE), SEQUENCE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of documents and whether they are good enough to keep, by rules and by trees fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    judged = judge_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings as four bytes each, with their errors and a checksum of the codebooks."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1).tolist()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
