"""Runs of words that stand in several documents, whatever surrounds them there."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import CHAIN, SMALL_SLICE_BYTES, if_small, mixed, run_hashes, slices, stored, strings, word_hashes, words

#: Words in a fingerprint. Each run is represented by the least fingerprint inside it, so equal runs
#: have equal ones, and neighbouring runs mostly share theirs.
FINGERPRINT = 10


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - width + reach], values[width - reach:])


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first code point of each word in its text and the one after its last, in the order of ``words``."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    letter = ~((data == 32) | (data >= 9) & (data <= 13))
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    first[filled] = letter[filled]
    last[filled - 1] = letter[filled - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    before = points[bounds[np.searchsorted(bounds, first, side="right") - 1]]
    return points[first] - before, points[last + 1] - before


@dataclass(frozen=True)
class Stretches:
    """The runs of some texts: the row of each word, the word at which each run starts, its hash and
    fingerprint; and stretches of neighbouring runs with one fingerprint: their first runs, lengths and hashes."""

    rows: np.ndarray
    starts: np.ndarray
    runs: np.ndarray
    prints: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def stretches(texts: pa.Array, size: int) -> Stretches:
    """Cuts texts into runs of ``size`` words and stretches of them."""
    coded, rows = words(texts)
    if len(rows) < size:
        none, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
        return Stretches(rows, none, codes, codes, none, none, codes)
    hashes, part = word_hashes(coded), min(FINGERPRINT, size)
    starts = np.flatnonzero(rows[:len(rows) - size + 1] == rows[size - 1:])
    prints, runs = least_of(run_hashes(hashes, part), size - part + 1)[starts], run_hashes(hashes, size)[starts]
    first = np.flatnonzero(breaks(rows[starts], prints, at=starts, after=starts + 1))
    lengths = np.diff(np.append(first, len(starts)))
    within = (np.arange(len(starts)) - np.repeat(first, lengths)).astype(np.uint64)
    sums = np.add.reduceat(mixed(runs + within * CHAIN), first) if len(first) else runs
    return Stretches(rows, starts, runs, prints, first, lengths, sums)


def breaks(*columns: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """True where a row doesn't continue the one before it: another value in a column, or ``at`` beyond the last ``after``."""
    new = np.ones(len(at), bool)
    new[1:] = at[1:] > after[:-1]
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def with_origin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to rows sorted by ``source`` and ``source_at`` the first place of the unbroken stretch that they are in."""
    before = np.empty((4, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        own = [batch.column(c).to_numpy() for c in ("source", "source_at", "after")]
        source, at, after = (np.append(b, o) for b, o in zip(before, own))
        new = breaks(source, at=at, after=after)
        origin = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        if before.size:
            origin[np.cumsum(new) == 1] = before[3, 0]
        before = np.array([[source[-1]], [at[-1]], [after[-1]], [origin[-1]]])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(origin[len(at) - batch.num_rows:])], [*batch.schema.names, "origin"])


def whole_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring runs, sorted by ``doc_id`` and ``at``, that have the same source."""
    names = ["doc_id", "start", "stop", "source", "origin", "kept"]
    span = lambda rows: pa.RecordBatch.from_arrays([*(pa.array(r) for r in rows[:5]), pa.array(rows[5].astype(bool))], names)
    open_, last = np.empty((6, 0), np.int64), np.empty((2, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        own = np.array([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in names])
        rows, (at, after) = np.append(open_, own, axis=1), np.append(last, [batch.column(c).to_numpy() for c in ("at", "after")], axis=1)
        first = np.flatnonzero(breaks(rows[0], *rows[3:], at=at, after=after))
        spans = rows[:, first]
        spans[2] = rows[2, np.append(first[1:], len(at)) - 1]
        open_, last = spans[:, -1:], np.array([at[-1:], after[-1:]])
        yield span(spans[:, :-1])
    yield span(open_)


def repeated_runs(texts: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` or more words of ``texts (doc_id, text)`` that another document holds word for word.

    Words stand between ASCII white space, line breaks included, with A-Z lower-cased.
    The first occurrence of ``size`` words, by doc_id and place, is their source. Neighbouring
    sources form one span, which is kept; neighbouring copies from the same span form one
    span too. Returns ``doc_id``, ``start`` and ``stop`` (code points), ``cluster_id`` (below
    zero, a hash of the kept span's place) and ``kept``. All that the spans of a cluster say
    stands in the kept one. Spans with different sources overlap by less than ``size`` words.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in slices(batch, "text", SMALL_SLICE_BYTES):
                x = stretches(own, size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(x.rows[x.starts[x.first]])), pa.array(x.prints[x.first].view(np.int64)),
                                                  pa.array(x.hashes.view(np.int64))], ["doc_id", "print", "stretch"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows to compare: whole stretches where all with their fingerprint are equal, single runs elsewhere."""
        for batch in batches:
            for part, own in slices(batch, "text", SMALL_SLICE_BYTES):
                x = stretches(own, size)
                whole, single = (np.isin(x.prints[x.first], part.column(c).flatten().to_numpy().view(np.uint64)) for c in ("equal", "mixed"))
                take = np.repeat(single, x.lengths)
                take[x.first[whole]] = True
                lengths, codes = np.ones(len(x.starts), np.int64), x.runs.copy()
                lengths[x.first[whole]], codes[x.first[whole]] = x.lengths[whole], x.hashes[whole]
                starts, lengths, codes = x.starts[take], lengths[take], codes[take]
                row = x.rows[starts]
                # Different texts under one doc_id get places far apart.
                base = np.array([(xxhash.xxh3_64_intdigest(t) >> 49) << 40 for t in strings(own)], np.int64) - np.searchsorted(x.rows, np.arange(len(own)))
                at = base[row] + starts
                _, first, same = np.unique(mixed(codes + mixed(row.astype(np.uint64))), return_index=True, return_inverse=True)
                start, stop = word_places(own)
                yield pa.RecordBatch.from_arrays([
                    pa.array(codes.view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(at), pa.array(lengths.astype(np.int32)), pa.array(at - at[first[same]]),
                    pa.array(start[starts].astype(np.int32)), pa.array((stop[starts + lengths + size - 2] - start[starts]).astype(np.int32))],
                    ["run", "doc_id", "at", "n", "since_first", "start", "chars"])

    prints = stored(texts.mapInArrow(sample, "doc_id long, print long, stretch long"), "fingerprints")
    shared = (prints.groupBy("print").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), (F.min("stretch") == F.max("stretch")).alias("alike"))
              .where("lo < hi").select("print", "alike"))
    asked = (prints.select("doc_id", "print").join(shared, "print").groupBy("doc_id")
             .agg(F.collect_set(F.when(F.col("alike"), F.col("print"))).alias("equal"), F.collect_set(F.when(~F.col("alike"), F.col("print"))).alias("mixed")))
    runs = stored(texts.join(if_small(stored(asked, "shared-fingerprints")), "doc_id")
                  .mapInArrow(compared, "run long, doc_id long, at long, n int, since_first long, start int, chars int"), "runs")
    sources = (runs.groupBy("run").agg(F.min("doc_id").alias("source"), F.min_by(F.col("at") - F.col("since_first"), "doc_id").alias("source_at"), F.max("doc_id").alias("last"), F.max("n").alias("n"))
               .where("source < last").select("run", "source", "source_at", (F.col("source_at") + F.col("n")).alias("after"))
               .repartition("source").sortWithinPartitions("source", "source_at")
               .mapInArrow(with_origin, "run long, source long, source_at long, after long, origin long").drop("after"))
    spans = (runs.join(sources, "run")
             .select("doc_id", "at", (F.col("at") + F.col("n")).alias("after"), F.col("start").cast("long").alias("start"), (F.col("start") + F.col("chars")).cast("long").alias("stop"), "source", "origin", ((F.col("doc_id") == F.col("source")) & (F.col("at") == F.col("source_at"))).alias("kept"))
             .repartition("doc_id").sortWithinPartitions("doc_id", "at")
             .mapInArrow(whole_spans, "doc_id long, start long, stop long, source long, origin long, kept boolean"))
    return spans.select("doc_id", "start", "stop", F.bitwise_not(F.shiftrightunsigned(F.xxhash64("source", "origin"), 1)).alias("cluster_id"), "kept")
