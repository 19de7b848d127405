"""Compresses vectors to a few bytes: each part of a vector is replaced by the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import look_up, stored
from qosmos.llm.vectors import as_lists, as_matrix, products, whole_vectors

#: Vectors compared with a codebook at once.
ROWS = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    apart = (entries.astype(np.int64)**2).sum(axis=1) - 2 * products(parts, entries)
    code = apart.argmin(axis=1)
    return code, apart[np.arange(len(parts)), code] + (parts.astype(np.int64)**2).sum(axis=1)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after some have moved, given each part's entry and distance before.

    A part whose entry stayed where it was is as far from all other unmoved entries as
    before, so only moved entries can be nearer. Parts whose entry moved look at all.
    """
    code, error = code.copy(), error.copy()
    lost = moved[code]
    if lost.any():
        code[lost], error[lost] = nearest(parts[lost], entries)
    active, steady = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(steady):
        at, distance = nearest(parts[steady], entries[active])
        better = (distance < error[steady]) | ((distance == error[steady]) & (active[at] < code[steady]))
        code[steady[better]], error[steady[better]] = active[at[better]], distance[better]
    return code, error


def assign(table: DataFrame, books: list[np.ndarray], moved: list[np.ndarray]) -> DataFrame:
    """Stores ``table`` with each part's ``codes`` and ``errors`` brought up to date."""
    shared = table.sparkSession.sparkContext.broadcast((books, moved))
    first = "codes" not in table.columns
    names = [c for c in table.columns if c not in ("codes", "errors")]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        ends = np.cumsum([book.shape[1] for book in books])[:-1]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                own = batch.slice(start, ROWS)
                parts = np.split(as_matrix(own.column("vector")), ends, axis=1)
                if first:
                    found = [nearest(x, book) for x, book in zip(parts, books, strict=True)]
                else:
                    codes, errors = as_matrix(own.column("codes")), as_matrix(own.column("errors"))
                    found = [reassign(x, book, new, codes[:, k], errors[:, k]) for k, (x, book, new) in enumerate(zip(parts, books, moved, strict=True))]
                codes, errors = (np.stack(x, axis=1) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([*own.select(names).columns, as_lists(codes.astype(np.int16)), as_lists(errors)], [*names, "codes", "errors"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name in names)
    return stored(table.mapInArrow(update, f"{kinds}, codes array<short>, errors array<long>"), "vector-codes")


def centred(table: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the floored mean of its parts; entries without parts stay.

    Tasks add up their own rows; the driver gets one sum for each component of the codebooks.
    """
    shapes = [book.shape for book in books]
    starts = np.cumsum([0, *(n * (width + 1) for n, width in shapes)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((n, width + 1), np.int64) for n, width in shapes]  # the last column counts parts
        for batch in batches:
            parts = np.split(as_matrix(batch.column("vector")), np.cumsum([w for _, w in shapes])[:-1], axis=1)
            for own, x, code in zip(sums, parts, as_matrix(batch.column("codes")).T, strict=True):
                order = np.argsort(code, kind="stable")
                first = np.flatnonzero(np.diff(code[order], prepend=-1))
                own[code[order][first]] += np.add.reduceat(np.column_stack([x, np.ones(len(x), np.int64)])[order].astype(np.int64), first, axis=0) if len(x) else 0
        flat = np.concatenate([own.reshape(-1) for own in sums])
        places = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(flat[places])], ["place", "total"])

    found = table.select("vector", "codes").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    flat = np.zeros(starts[-1], np.int64)
    flat[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    means = []
    for book, start, (n, width) in zip(books, starts, shapes, strict=False):
        own = flat[start:start + n * (width + 1)].reshape(n, width + 1)
        used = own[:, -1:] > 0
        means.append(np.where(used, own[:, :-1] // np.maximum(own[:, -1:], 1), book))
    return means


def compress(table: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for the vectors of ``table (vec_id, label, embedding)``, and the codebooks, one for each part.

    Components become floor(scale * x), and vectors are cut into ``parts`` consecutive parts
    (at most 256 ``entries`` each, so a code takes a byte). The codebooks start as the vectors
    with the smallest ids. Each round assigns parts to their nearest entries and then moves
    entries to the means of their parts; parts are assigned once more at the end. Assignments
    and distances are stored between rounds, so later rounds compare little.

    Returns ``vec_id``, ``label``, ``codes``, ``error`` (squared distance to the entries) and
    ``label_error`` (errors summed over the rows with that label, nulls together). Rows
    without a usable vector are left out, see ``whole_vectors``. Repeated rows count one by
    one; null ids sort last. Fewer vectors than entries make smaller codebooks, an empty
    table empty ones.
    """
    rows = whole_vectors(table.select("vec_id", "label", "embedding"), scale)
    first = np.array([r["vector"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()], np.int64)
    books = np.array_split(first, parts, axis=1) if len(first) else [np.empty((0, 0), np.int64)] * parts
    if not len(first):
        return rows.select("vec_id", "label", F.lit(None).cast("array<short>").alias("codes"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error"))), books
    state = assign(rows, books, [])
    for _ in range(rounds):
        before, books = books, centred(state, books)
        state = assign(state, books, [(old != new).any(axis=1) for old, new in zip(before, books, strict=True)])
    errors = state.select("vec_id", "label", "codes", F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    sums = stored(errors.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")), "label-errors")
    return look_up(errors, sums, "label", "rows"), books
