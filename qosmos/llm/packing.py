"""Packing token sequences into as few fixed-length training sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qosmos.llm.text import slices, stored
from qosmos.llm.tokens import Encoder, crc32, with_end

#: Fillings looked at around one piece, those kept as branches, steps to find them, and branches taken in all.
FILLINGS, KEPT, STEPS, BRANCHES = 50, 3, 2_000, 2_000
#: Parts into which the pieces of one length are dealt while they are numbered.
PARTS = 64


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces (``counts[length]`` of each), least waste first.

    A filling is dominated if another piece still fits, or if a longer piece fits in the
    place of one that it has. The first one found takes the longest piece that fits, again
    and again; the search ends when nothing is wasted or after STEPS.
    """
    lengths = np.flatnonzero(counts).tolist()
    found: list[tuple[int, tuple[int, ...]]] = []
    stack: list[tuple[int, int, tuple[int, ...]]] = [(len(lengths) - 1, room, ())]
    for _ in range(STEPS):
        if not stack or len(found) == FILLINGS:
            break
        at, left, chosen = stack.pop()
        at = min(at, bisect_right(lengths, left) - 1)
        if at >= 0 and chosen.count(lengths[at]) >= counts[lengths[at]]:
            stack.append((at - 1, left, chosen))
        elif at >= 0:
            stack += [(at - 1, left, chosen), (at, left - lengths[at], (*chosen, lengths[at]))]
        else:
            used = Counter(chosen)
            spare = lambda low, high: any(used[x] < counts[x] for x in lengths[bisect_right(lengths, low):bisect_right(lengths, high)])
            if not spare(0, left) and not any(spare(x, x + left) for x in used):
                found.append((left, chosen))
                if not left:
                    break
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Bin completion by branch and bound: ``(lengths in a sequence, number of such sequences)``.

    ``counts[length]`` is the number of pieces, so the work depends on the capacity, not on
    the number of documents. Each step completes the longest piece left with an undominated
    filling, as often as the pieces allow. The first descent takes the best fit each time
    and is the first solution to beat; a branch ends as soon as its waste means that it
    can't use fewer sequences than the best solution.
    """
    total = int(counts @ np.arange(len(counts)))
    fewest = -(-total // capacity)
    best, size, branches = None, 0, 0
    stack = [(counts, 0, None, ())]
    while stack:
        left, waste, plan, chosen = stack.pop()
        if chosen:
            need = Counter(chosen)
            times = min(int(left[length]) // n for length, n in need.items())
            left = left.copy()
            for length, n in need.items():
                left[length] -= n * times
            waste, plan = waste + times * (capacity - sum(chosen)), (plan, chosen, times)
        if best is not None and total + waste > (size - 1) * capacity:
            continue
        if not left.any():
            best, size = plan, (total + waste) // capacity
            if size == fewest:
                break
            continue
        branches += 1
        if best is not None and branches > BRANCHES:
            break
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        stack += [(left, waste, plan, (longest, *f)) for f in reversed(fillings(rest, capacity - longest)[:KEPT])]
    out = []
    while best is not None:
        best, chosen, times = best
        out.append((chosen, times))
    return out[::-1]


def cut_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """Encodes documents ``(doc_id, text)`` and cuts those longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length`` and ``ids_crc32``. Only the first piece of a cut document can be
    shorter than the capacity. A null text has the end id only.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                bounds, ids = with_end(*Encoder.of(tokenizer).encode(texts), end)
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    stops = [*range((b - a) % capacity or capacity, b - a, capacity), b - a]
                    rows += [(doc_id, k, start, stop - start, crc32(ids[a + start:a + stop]))
                             for k, (start, stop) in enumerate(zip([0, *stops], stops))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every piece a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``length`` (1 to ``capacity``) and any other columns, which stay; rows
    may repeat. Pieces of a sequence stand without gaps from offset 0, and the sequences
    are as few as the search finds. An empty table stays empty.

    Only the number of pieces of each length reaches the driver. The plan says which places
    the pieces of a length fill; each piece takes the place of its number among them.
    """
    dealt = stored(pieces.withColumn("_part", F.pmod(F.xxhash64(*pieces.columns), F.lit(PARTS))), "pieces")
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(sizes.withColumn("_base", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in bases.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]

    # Places by length: from a number on, the pieces go to consecutive sequences, `copies` to each.
    places, taken, first = [], Counter(), 0
    for chosen, times in pack_lengths(counts, capacity):
        offset = 0
        for length, copies in Counter(chosen).items():
            places.append((length, taken[length], first, copies, offset))
            taken[length] += copies * times
            offset += copies * length
        first += times
    plan = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    bounds = {int(length): (bisect_left(plan[:, 0], length), bisect_right(plan[:, 0], length)) for length in set(plan[:, 0].tolist())}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            row = np.empty(len(length), np.int64)
            for own in np.unique(length).tolist():
                low, high = bounds[own]
                here = length == own
                row[here] = low + np.searchsorted(table[low:high, 1], number[here], side="right") - 1
            _, start, sequence, copies, offset = table[row].T
            step, slot = np.divmod(number - start, copies)
            kept = [c for c in batch.schema.names if c != "_number"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sequence + step), pa.array(offset + slot * length)],
                                             [*kept, "sequence_id", "offset"])

    own = Window.partitionBy("length", "_part").orderBy(*pieces.columns)
    numbered = (dealt.withColumn("_number", F.row_number().over(own) - 1).join(F.broadcast(bases), ["length", "_part"])
                .select(*pieces.columns, (F.col("_number") + F.col("_base")).alias("_number")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
