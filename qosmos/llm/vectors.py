"""Whole-number vectors: rounding, storage and exact products, shared by the jobs on embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import stored

#: Components are held within this magnitude, so that sums of their products fit 64 bits.
LIMIT = 2**27


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as a matrix with a row for each."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.reshape(-1)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of each row of ``a`` with each row of ``b``, exact: by floats if they hold all sums, else by integers."""
    most = np.abs(a).max(initial=0).item() * np.abs(b).max(initial=0).item() * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def whole_vectors(table: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Replaces ``column`` by ``vector``, the integers floor(scale * x), stores the rows and returns them.

    Rows take no part if their vector is null, empty, holds null or non-finite components,
    or isn't as long as most vectors. Components beyond 2**27 after scaling count as that.
    """
    others = [c for c in table.columns if c != column]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name != column)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls turn into NaN
            bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(values)], minlength=len(sizes)) > 0
            keep = (sizes > 0) & ~bad
            values = np.clip(np.floor(values[np.repeat(keep, sizes)] * scale), -LIMIT, LIMIT).astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes[keep])]).astype(np.int32)
            part = batch.select(others).filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], [*others, "vector"])

    found = stored(table.select(*others, column).mapInArrow(whole, f"{kinds}, vector array<int>"), "vectors")
    usual = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == usual["length"]) if usual else found
