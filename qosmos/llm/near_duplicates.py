"""Near-duplicate documents by min-max hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.similar import link_similar
from qosmos.llm.text import SMALL_SLICE_BYTES, if_small, long_lists, mixed, shingles, slices, stored

#: Hash functions; each gives two signature values, the smallest and the largest hash of the set.
FUNCTIONS = 75
#: Signature values that must agree for two documents to meet. With 150 values in 30 bands of
#: 5, two sets of similarity 0.8 miss each other with a probability of 7 in a million.
BAND = 5
_SEEDS = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def minmax_bands(items: np.ndarray) -> np.ndarray:
    """The band hashes of a set of 64-bit hashes: one evaluation of a hash function serves two signature values."""
    low, high = np.full(FUNCTIONS, ~np.uint64(0)), np.zeros(FUNCTIONS, np.uint64)
    for at in range(0, len(items), 1024):
        h = _SEEDS[:, None] * items[None, at:at + 1024]
        np.minimum(low, h.min(axis=1), out=low)
        np.maximum(high, h.max(axis=1), out=high)
    values = mixed(np.concatenate([low, high])).reshape(BAND, -1)  # a function's two values fall into different bands
    bands = np.arange(values.shape[1], dtype=np.uint64)
    for row in values:
        bands = mixed(bands + row)
    return bands


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents ``(doc_id, text)`` whose word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (true for that document). Texts are compared
    with A-Z lower-cased, by the words between ASCII white space. A text with fewer words
    than a shingle counts as one shingle; null texts and texts without words have none and
    are linked with nothing. Other columns are ignored. Rows that repeat a doc_id with the
    same text get the same result; a null doc_id links with nothing and is kept.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", SMALL_SLICE_BYTES):
                sets = shingles(texts, shingle)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    long_lists([minmax_bands(s) if len(s) else s for s in sets])], ["doc_id", "n_shingles", "digest", "bands"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", SMALL_SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), long_lists(shingles(texts, shingle))], ["node", "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    # Documents with equal sets are one item from here on, whatever their number.
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    items = usable.join(classes, "digest").where("doc_id = node").select("node", "bands")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = if_small(stored(nodes, "nodes"))
        return texts.join(wanted, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(full, "node long, items array<long>")

    labels = link_similar(items, sets_of, percent)
    groups = classes.join(labels, "node", "left").select("digest", F.coalesce("label", "node").alias("component_id"))
    grouped = sketches.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
    out = grouped.join(groups, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
