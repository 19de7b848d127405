"""Severity of toxic language by ordinal regression on sparse word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.contamination import normalised
from qosmos.llm.text import slices, words

#: Labelled documents that a model is fitted on, at most, and words of each that are looked at.
SAMPLE = 20_000
#: Text handled at once inside a task: each of its words has several features.
PART_BYTES = 2 << 20
#: Features kept: those that tell toxic from other documents most clearly.
FEATURES = 2_000
#: A feature must be this many times more common in toxic documents than in others.
LIFT = 1.2
#: A word is described by itself and by its first letters, for languages that inflect.
STEMS = (4, 5, 6)
#: Severity grades: 0 clean, 1 toxic, 2 severe (denser than the median toxic document).
GRADES = 3


@dataclass(frozen=True)
class SeverityModel:
    """A cumulative-link model: P(grade > k) = sigmoid(weights . features - thresholds[k]).

    All thresholds share the weights. ``weights`` maps the hash of a feature to its weight;
    a document's features are the numbers of its words that have them, as log(1 + n).
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def word_features(word: str) -> list[int]:
    """Hashes of the word and of its stems, as signed 64-bit numbers."""
    names = [f"={word}", *(f"^{word[:n]}" for n in STEMS if len(word) >= n)]
    return [xxhash.xxh3_64_intdigest(n) - 2**63 for n in names]


def document_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, feature, n)`` triples of the texts, and the number of words of each text.

    Features of a word are worked out once for each distinct word; with ``wanted`` (sorted), only those are returned, as their places in it.
    """
    coded, rows = words(normalised(texts))
    per_word = [word_features(w) for w in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, per_word), np.int64, len(per_word))
    flat = np.fromiter((f for own in per_word for f in own), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(per_word)), sizes)
    if wanted is not None:
        at = np.minimum(np.searchsorted(wanted, flat), max(0, len(wanted) - 1))
        hit = wanted[at] == flat if len(wanted) else np.zeros(len(flat), bool)
        flat, owner = at[hit], owner[hit]
        sizes = np.bincount(owner, minlength=len(per_word))
    starts = np.cumsum(sizes) - sizes
    codes = coded.indices.to_numpy(zero_copy_only=False)
    n = sizes[codes]
    row = np.repeat(rows, n)
    feature = flat[np.repeat(starts[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(feature) != 0)])) if len(row) else np.empty(0, np.int64)
    return row[new], feature[new], np.diff(np.append(new, len(row))), np.bincount(rows, minlength=len(texts))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 2e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model for sparse ``(row, column, value)`` data.

    Minimises the mean log loss of the tests "grade > k" plus a quadratic penalty on the
    weights, by gradient steps with momentum scaled to each coordinate (Adam).
    """
    above = grades[:, None] > np.arange(GRADES - 1)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    state = np.concatenate([np.zeros(width), np.log(1 / share - 1)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        score = np.bincount(rows, state[:width][columns] * values, len(grades))
        error = (1 / (1 + np.exp(np.clip(state[width:] - score[:, None], -30, 30))) - above) / len(grades)
        slope = np.concatenate([np.bincount(columns, error.sum(axis=1)[rows] * values, width) + penalty * state[:width], -error.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state[width:] = np.sort(state[width:])
    return state[:width], state[width:]


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fits the severity model on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are passed
    over. The documents with the smallest hashes of their ids form the sample, equal texts
    once. Executors turn them into features; the driver gets the FEATURES most telling ones
    and their counts in the sample. Without labelled toxic documents the model finds nothing.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
             .groupBy("text").agg(F.max("toxic").alias("toxic")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of either label with each feature, and in feature 0's place the number of documents."""
        for batch in batches:
            for part, own in slices(batch, "text", PART_BYTES):
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
                row, feature, _, _ = document_features(own)
                names, at = np.unique(feature, return_inverse=True)
                bad = np.bincount(at, toxic[row], len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(names, 0)), pa.array(np.append(bad, toxic.sum())),
                    pa.array(np.append(np.bincount(at, minlength=len(names)) - bad, len(own) - toxic.sum()))], ["feature", "bad", "good"])

    counts = texts.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = counts.persist()
    size = counts.where("feature = 0").first()
    if size is None or not size["bad"]:
        counts.unpersist()
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.full(GRADES - 1, 30.0))
    odds = F.log((F.col("bad") + 0.5) / size["bad"] / ((F.col("good") + 0.5) / max(1, size["good"])))
    telling = (counts.where("feature <> 0 and bad >= 3").where(odds >= np.log(LIFT).item()).withColumn("weight", F.col("bad") * odds)
               .orderBy(F.desc("weight"), "feature").limit(FEATURES).select("feature").toPandas())
    counts.unpersist()
    features = np.sort(telling["feature"].to_numpy(np.int64))
    shared = spark.sparkContext.broadcast(features)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in slices(batch, "text", PART_BYTES):
                row, place, n, sizes = document_features(own, shared.value)
                bounds = np.searchsorted(row, np.arange(len(own) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int64))) for x in (place, n)]
                yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.int64()), pa.array(sizes.astype(np.int64)), *lists], ["toxic", "size", "places", "counts"])

    data = texts.mapInArrow(describe, "toxic long, size long, places array<long>, counts array<long>").toPandas()
    toxic, places, n = data["toxic"].to_numpy(), np.concatenate([*data["places"], []]).astype(np.int64), np.concatenate([*data["counts"], []])
    rows = np.repeat(np.arange(len(data)), data["places"].map(len))
    density = np.bincount(rows, n, len(data)) / np.maximum(1, data["size"].to_numpy())
    grades = toxic * (1 + (density > np.median(density[toxic == 1])))
    return SeverityModel(features, *fit_ordinal(rows, places, np.log1p(n), grades, len(features)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``(doc_id, severity, toxic)`` for each row of ``docs (doc_id, text)``, by its whole text.

    ``severity`` is the expected grade, from 0 (clean) to 2 (severe); ``toxic`` is true if a
    grade above 0 is likelier than not. Null and empty texts have no features and get the
    lowest severity. Repeated rows and null ids stay; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part, texts in slices(batch, "text", PART_BYTES):
                row, place, n, _ = document_features(texts, own.features)
                total = np.bincount(row, own.weights[place] * np.log1p(n), len(texts))
                above = 1 / (1 + np.exp(np.clip(own.thresholds - total[:, None], -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)], ["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, severity double, toxic boolean")
