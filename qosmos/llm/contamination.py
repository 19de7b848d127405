"""Finding benchmark passages in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import CHAIN, mixed, slices, stored, word_hashes, words

#: Benchmark text that is broadcast at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 32 << 20
#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RESULT = "doc_id long, n_words long, hits array<struct<first:int,stop:int>>, items array<string>"


def normalised(texts: pa.Array) -> pa.Array:
    """Lower-case words of letters, digits and non-ASCII characters, with one space between them."""
    return pc.replace_substring_regex(pc.ascii_lower(texts), SEPARATORS, " ")


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size if len(out) else 0):
        out = out * CHAIN + hashes[k:len(hashes) - size + 1 + k]
    return mixed(out)


def item_windows(texts: list[str], ids: list[str], size: int) -> dict[int, dict[tuple[str, ...], set[str]]]:
    """The windows of the benchmark items by their length in words, each with the items that hold it."""
    found: dict[int, dict[tuple[str, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for text, item in zip(normalised(pa.array(texts, pa.string())).to_pylist(), ids, strict=True):
        own = [w for w in text.split(" ") if w]
        length = min(size, len(own))
        for at in range(len(own) - length + 1 if own else 0):
            found[length][tuple(own[at:at + length])].add(item)
    return {length: dict(by_window) for length, by_window in found.items()}


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Marks the words of ``docs (doc_id, text)`` that lie in a window of a ``benchmark (item_id, text)`` item.

    A window is ``size`` consecutive words of an item; an item with fewer words is one
    window. Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (merged
    ranges ``first, stop`` of hit words, stop exclusive) and ``items`` (the distinct ids of
    the items found, as sorted strings). Null texts have no words; items without words are
    never found. Repeated rows, null ids and other columns need no care.

    The benchmark is broadcast as a set of window hashes, in blocks of ``block_bytes`` of
    text so that any benchmark fits; a hit counts only if the words themselves are equal.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(item_windows([r["text"] for r in rows], [str(r["item_id"]) for r in rows], size))
        if blocks == 1:
            return texts.mapInArrow(_search(known), RESULT)
        # Several blocks: number the rows once, search each block, and merge what was found for a row.
        if out is None:
            texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts")
            out = []
        out.append(stored(texts.select(F.col("row").alias("doc_id"), "text").mapInArrow(_search(known), RESULT), "hits"))
    merged = out[0]
    for more in out[1:]:
        merged = merged.union(more)
    merged = merged.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
                                          F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return (texts.select("doc_id", "row").join(merged.withColumnRenamed("doc_id", "row"), "row")
            .select("doc_id", "n_words", "hits", "items").mapInArrow(_merge, RESULT))


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, stop in sorted(ranges):
        if out and first <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"first": first, "stop": stop})
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = [_merged([(h["first"], h["stop"]) for h in row]) for row in batch.column("hits").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(hits, _HITS), batch.column("items")], batch.schema.names)


_HITS = pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))


def _search(known):
    """Scans texts for the broadcast windows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash = {}
        for length, by_window in known.value.items():
            flat = pa.array([w for window in by_window for w in window], pa.string()).dictionary_encode()
            hashes = word_hashes(flat).reshape(-1, length)
            chained = np.zeros(len(hashes), np.uint64)
            for k in range(length):
                chained = chained * CHAIN + hashes[:, k]
            by_hash[length] = np.sort(mixed(chained))
        for batch in batches:
            for part, texts in slices(batch, "text"):
                coded, rows = words(normalised(texts))
                own, bounds = word_hashes(coded), np.searchsorted(rows, np.arange(len(texts) + 1))
                hits, items = defaultdict(list), defaultdict(set)
                for length, wanted in by_hash.items():
                    here = windows(own, length)
                    at = np.searchsorted(wanted, here)
                    at[at == len(wanted)] = 0
                    starts = np.flatnonzero(wanted[at] == here)
                    for start in starts[rows[starts] == rows[starts + length - 1]].tolist():
                        holders = known.value[length].get(tuple(coded[start:start + length].to_pylist()))
                        if holders:  # else another window has the same hash
                            row = int(rows[start])
                            first = start - int(bounds[row])
                            hits[row].append((first, first + length))
                            items[row] |= holders
                n = len(texts)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                    pa.array([_merged(hits[i]) if i in hits else [] for i in range(n)], _HITS),
                    pa.array([sorted(items[i]) if i in items else [] for i in range(n)], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "hits", "items"])
    return scan


def keep_clean(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents in which nothing was found; the others leave the corpus."""
    bad = found.where(F.size("items") > 0).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")
