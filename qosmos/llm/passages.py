"""Passages that repeat across documents, word for word or nearly so."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.similar import link_similar
from qosmos.llm.text import SMALL_SLICE_BYTES, if_small, long_lists, mixed, shingles, slices, stored
from qosmos.llm.word_runs import repeated_runs

#: Hash functions and how many must agree in a band: 10 bands of 2. Paragraphs of similarity 0.8 miss
#: each other with a probability of 4 in 100,000; unrelated ones share no run of five words, so none is needed to part them.
FUNCTIONS, BAND = 20, 2
_SEEDS = mixed(np.arange(101, 101 + FUNCTIONS, dtype=np.uint64)) | np.uint64(1)


def min_bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The MinHash band hashes of sets of 64-bit hashes, none of them empty."""
    if not sets:
        return []
    flat, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    low = np.array([np.minimum.reduceat(flat * seed, first) for seed in _SEEDS])
    bands = np.arange(FUNCTIONS // BAND, dtype=np.uint64)[:, None]
    for part in mixed(low).reshape(BAND, FUNCTIONS // BAND, len(sets)):
        bands = mixed(bands + part)
    return list(bands.T)


def paragraphs(texts: pa.Array, least_words: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lines of at least ``least_words`` words: the row and the first code point of each, and their text."""
    lists = pc.split_pattern(texts, "\n")
    lines, rows = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    before = np.concatenate([[0], ends])
    starts = before[:-1] - before[np.searchsorted(rows, rows)]
    long_ = pc.greater_equal(pc.count_substring_regex(lines, r"[^ \t\v\f\r]+"), least_words)
    keep = long_.to_numpy(zero_copy_only=False)
    return rows[keep], starts[keep], lines.filter(long_)


def outside(spans: DataFrame, others: DataFrame) -> DataFrame:
    """The ``spans`` without those clusters whose every span lies inside spans of one cluster of ``others``."""
    around = others.select("doc_id", F.col("start").alias("from"), F.col("stop").alias("to"), F.col("cluster_id").alias("other"))
    inside = (spans.join(around, "doc_id").where("from <= start and stop <= to")
              .groupBy("cluster_id", "other").agg(F.count("*").alias("n")))
    covered = inside.join(spans.groupBy("cluster_id").agg(F.count("*").alias("n")), ["cluster_id", "n"], "left_semi")
    return spans.join(if_small(stored(covered.select("cluster_id").distinct(), "covered")), "cluster_id", "left_anti").select(spans.columns)


def repeated_passages(docs: DataFrame, least_words: int = 25, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Finds passages that stand in several documents and says which occurrence stays.

    These are all runs of ``least_words`` or more words that another document holds word for
    word, across line breaks and whatever surrounds them, and paragraphs that are alike.
    Returns one row per occurrence: ``doc_id``, ``start`` and ``stop`` (code points in the
    text), ``cluster_id`` and ``kept``, true for one occurrence of each cluster, the first by
    doc_id and start. What lies inside the passages of one other cluster everywhere has no rows of its own.
    Documents without such a passage have no row. Null texts have no passages and rows with
    a null doc_id are passed over; rows that repeat a doc_id count as one document. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    alike = stored(similar_paragraphs(texts, least_words, shingle, percent), "similar-paragraphs")
    runs = stored(outside(stored(repeated_runs(texts, least_words), "repeated-runs"), alike), "other-runs")
    return outside(alike, runs).unionByName(runs)


def similar_paragraphs(texts: DataFrame, least_words: int, shingle: int, percent: int) -> DataFrame:
    """Paragraphs of ``texts (doc_id, text)`` that have their like in another document.

    A paragraph is a line of at least ``least_words`` words. Two are alike if their runs of
    ``shingle`` words have a Jaccard similarity of ``percent`` or more, with A-Z lower-cased.
    The columns are those of ``repeated_passages``.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", SMALL_SLICE_BYTES):
                rows, starts, lines = paragraphs(texts, least_words)
                sets = shingles(lines, shingle)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows)), pa.array(starts), pc.add(pa.array(starts), pc.utf8_length(lines).cast(pa.int64())),
                    pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    long_lists(min_bands(sets))], ["doc_id", "start", "stop", "digest", "bands"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", SMALL_SLICE_BYTES):
                rows, starts, lines = paragraphs(texts, least_words)
                wanted = [{p["start"]: p["node"] for p in own} for own in part.column("places").to_pylist()]
                nodes = [wanted[row].get(start) for row, start in zip(rows.tolist(), starts.tolist(), strict=True)]
                asked = pa.array([n is not None for n in nodes], pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array([n for n in nodes if n is not None], pa.int64()),
                                                  long_lists(shingles(lines.filter(asked), shingle))], ["node", "items"])

    found = stored(texts.mapInArrow(sketch, "doc_id long, start long, stop long, digest binary, bands array<long>")
                   .withColumn("node", F.monotonically_increasing_id()), "paragraphs")
    # Paragraphs with equal shingles are one item from here on, whatever their number.
    classes = stored(found.groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")), "classes")
    items = found.join(classes.select("node"), "node", "left_semi").select("node", "bands")

    def sets_of(nodes: DataFrame) -> DataFrame:
        places = found.join(nodes, "node", "left_semi").groupBy("doc_id").agg(F.collect_set(F.struct("start", "node")).alias("places"))
        return texts.join(if_small(stored(places, "places")), "doc_id").mapInArrow(full, "node long, items array<long>")

    labels = link_similar(items, sets_of, percent)
    grouped = classes.join(labels, "node", "left").withColumn("cluster_id", F.coalesce("label", "node"))
    across = grouped.groupBy("cluster_id").agg(F.min("lo").alias("first_doc"), F.max("hi").alias("last_doc")).where("first_doc < last_doc")
    chosen = stored(grouped.join(across, "cluster_id").select("digest", "cluster_id", "first_doc"), "repeated")
    out = found.select("doc_id", "start", "stop", "digest").distinct().join(chosen, "digest")
    first = out.where("doc_id = first_doc").groupBy("cluster_id").agg(F.min("start").alias("first_start"))
    return (out.join(first, "cluster_id")
            .select("doc_id", "start", "stop", "cluster_id", ((F.col("doc_id") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))).alias("kept")))
