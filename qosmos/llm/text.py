"""Helpers shared by the text operators: bounded Arrow slices, words, hashes and stored tables."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.sources.tables import checkpoint_dir, work_dir

#: Text handled at once inside a task; a single longer text is handled alone.
SLICE_BYTES = 4 << 20
#: The same for steps that hold several numbers for each word.
SMALL_SLICE_BYTES = 1 << 20
#: Tables up to this many rows of a few numbers each may be broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000
#: Odd multiplier that chains the hashes of consecutive words.
CHAIN = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a result that later steps reuse to the shared checkpoint folder and reads it back.

    Lost executors then never force recomputation of earlier steps. Sessions without a
    checkpoint folder keep the rows in memory and on disk instead.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    path = work_dir(spark, name)
    df.write.parquet(path, compression="zstd")  # places and counts take far less room than with the default
    return spark.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame) -> DataFrame:
    """Marks a stored table of ids for broadcast if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Adds the columns of a stored table with one row for each key of ``rows``; null keys match.

    ``size`` names its column with the key's number of rows, which isn't added. If the table
    is too large for a broadcast, only keys with a notable share of all rows are broadcast,
    so that none of them meets in one task; the others are shuffled.
    """
    def joined(own: DataFrame, part: DataFrame, how: str) -> DataFrame:
        part = part.drop(size).withColumnRenamed(key, "_key")
        return own.join(part, own[key].eqNullSafe(part["_key"]), how).drop("_key")

    if table.count() <= BROADCAST_ROWS:
        return joined(rows, F.broadcast(table), "inner")
    least = table.agg(F.sum(size)).first()[0] / BROADCAST_ROWS
    hot, others = table.where(F.col(size) > least), table.where(F.col(size) <= least)
    return joined(rows, F.broadcast(hot), "inner").unionByName(joined(joined(rows, F.broadcast(hot), "left_anti"), others, "inner"))


def return_memory() -> None:
    """Gives memory that Arrow and the C library keep for later use back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Splits a batch into runs of rows with at most ``limit`` bytes of text (or one row); null texts become empty.

    Workers live on between jobs, so memory that is no longer used goes back to the machine after each run.
    """
    texts = batch.column(column).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        return_memory()
        start = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection), so that minima over them are fair draws."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings, many times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space, with A-Z lower-cased, and the row of each."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(real).dictionary_encode(), rows.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


def word_hashes(coded: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash for each word; each distinct word is hashed once."""
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in strings(coded.dictionary)), np.uint64, len(coded.dictionary))
    return own[coded.indices.to_numpy(zero_copy_only=False)]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words."""
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * CHAIN + hashes[k:len(hashes) - size + 1 + k] if len(runs) else runs
    return mixed(runs)


def shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words counts as one run of all it has; a text without words has none.
    """
    coded, rows = words(texts)
    hashes = word_hashes(coded)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    runs = run_hashes(hashes, size)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = short * CHAIN + h
            out.append(mixed(np.array([short], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow column of long arrays from 64-bit hash arrays."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
