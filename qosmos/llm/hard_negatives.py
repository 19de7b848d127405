"""Hard negatives: vectors of other labels that are close to an anchor, but not as close as its positives.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the least and
greatest value of every component. Interval arithmetic on these bounds gives the range of
scores that a block can hold for an anchor, and only blocks that can matter are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qosmos.llm.text import stored
from qosmos.llm.vectors import as_lists, as_matrix, products, whole_vectors

#: Vectors in a block.
BLOCK = 1024
#: Blocks whose bounds are compared with anchors at once, on average.
BOUNDS = 256
#: Components that the curve runs through (those that vary most) and bits of each.
AXES, BITS = 8, 7
LOWEST, HIGHEST = -2**62, 2**62


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells, one in a row, along a Hilbert curve through ``2 ** bits`` cells in each direction."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the curve inside each cube
        low = (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):  # neighbouring cubes differ in one bit
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def blocks_of(rows: DataFrame) -> DataFrame:
    """Stores ``rows (vec_id, label, anchor, vector)`` in blocks along the curve.

    A block has the ``ids``, ``labels``, ``anchors`` and ``vectors`` of its rows, by id, and
    its bounds ``low`` and ``high``.
    """
    spark = rows.sparkSession

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("vector")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))), pa.array(x.sum(axis=0)), pa.array((x**2).sum(axis=0))], ["axis", "n", "total", "squares"])

    size = F.sum("n")
    mean = F.sum("total") / size
    deviation = F.sqrt(F.greatest(F.sum("squares") / size - mean * mean, F.lit(0.0)))
    axes = (rows.select("vector").mapInArrow(spread, "axis long, n long, total double, squares double").where("n > 0").groupBy("axis")
            .agg(mean.alias("mean"), deviation.alias("deviation")).orderBy(F.desc("deviation"), "axis").limit(AXES).toPandas())
    shared = spark.sparkContext.broadcast((axes["axis"].to_numpy(np.int64), axes["mean"].to_numpy(), np.maximum(axes["deviation"].to_numpy(), 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axis, mean, deviation = shared.value
        for batch in batches:
            x = as_matrix(batch.column("vector"))[:, axis]
            cells = np.clip(((x - mean) / (4 * deviation) + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)  # two deviations either way
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_places(cells, BITS))], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = batch.slice(start, BLOCK)
                own = own.take(pa.array(np.argsort(own.column("vec_id").to_numpy(), kind="stable")))
                x = as_matrix(own.column("vector")).astype(np.int32)
                one = pa.array([0, len(own)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(one, own.column(c)) for c in ("vec_id", "label", "anchor")), pa.array([x.tobytes()]), as_lists(x.min(axis=0)[None]), as_lists(x.max(axis=0)[None])],
                    ["ids", "labels", "anchors", "vectors", "low", "high"])

    kinds = "vec_id long, label long, anchor boolean, vector array<int>"
    ordered = rows.mapInArrow(place, f"{kinds}, place long").repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")
    packed = ordered.mapInArrow(pack, "ids array<long>, labels array<long>, anchors array<boolean>, vectors binary, low array<int>, high array<int>")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def matrix(data: pa.Scalar, rows: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.int32).reshape(rows, -1)


def numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def matches(asked: pa.RecordBatch, k: int, same: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``count`` rows of a block for each window of an anchor group, as ``(window, place in the block, score)``.

    A window accepts scores from ``least`` to ``most`` of rows whose label is, or isn't, that of its anchor.
    """
    cell = lambda name: asked.column(name)[k]
    ids, labels, own, owner = (numbers(cell(c)) for c in ("ids", "labels", "own_labels", "owner"))
    least, most, at = numbers(cell("least")), numbers(cell("most")), numbers(cell("at"))
    scores = products(matrix(cell("own_vectors"), len(own)), matrix(cell("vectors"), len(ids)))
    fits = (own[:, None] == labels) == same
    if cell("block").as_py() == cell("home").as_py():
        fits[np.arange(len(own)), at] = False  # the anchor itself
    scores, fits = scores[owner], fits[owner]
    window, row = np.nonzero(fits & (scores >= least[:, None]) & (scores <= most[:, None]))
    score = scores[window, row]
    order = np.lexsort((row, -score, window))  # rows of a block are in the order of their ids
    window, row, score = window[order], row[order], score[order]
    first = np.searchsorted(window, window)
    best = np.arange(len(window)) - first < count
    return window[best], row[best], score[best]


def search(groups: DataFrame, blocks: DataFrame, same: bool, count: int) -> DataFrame:
    """The best ``count`` rows for each window of the anchor groups, as ``(home, window, id, score, rank)``.

    An anchor group has the anchors of one block, its ``home``. Its windows are first raised to the
    ``count``-th best score found at home. Other blocks are read only if their bounds allow
    a score inside some window.
    """
    data = blocks.select("block", "ids", "labels", "vectors")

    def raise_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                window, _, score = matches(batch, k, same, count)
                least = numbers(batch.column("least")[k]).copy()
                last = np.flatnonzero(np.bincount(window, minlength=len(least)) == count)
                least[last] = score[np.searchsorted(window, last, side="right") - 1]
                part = batch.slice(k, 1)
                yield pa.RecordBatch.from_arrays([as_lists(least[None]) if c == "least" else part.column(c) for c in names], names)

    names = groups.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in groups.schema)
    at_home = groups.join(data, groups["home"] == data["block"])
    groups = stored(at_home.mapInArrow(raise_least, kinds), "anchor-windows")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                cell = lambda name: batch.column(name)[k]
                bounds = cell("bounds").values
                low, high = (as_matrix(bounds.field(c)).astype(np.int64) for c in ("low", "high"))
                own = matrix(cell("own_vectors"), len(numbers(cell("own_labels")))).astype(np.int64)
                up, down = np.maximum(own, 0), np.minimum(own, 0)
                owner = numbers(cell("owner"))
                most = (products(up, high) + products(down, low))[owner]
                least = (products(up, low) + products(down, high))[owner]
                needed = ((most >= numbers(cell("least"))[:, None]) & (least <= numbers(cell("most"))[:, None])).any(axis=0)
                chosen = bounds.field("block").filter(pa.array(needed))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(chosen), cell("home").as_py(), np.int64)), chosen], ["home", "block"])

    shares = max(1, blocks.count() // BOUNDS)
    share = F.pmod(F.xxhash64("block"), F.lit(shares))
    bounds = blocks.select(share.alias("share"), F.struct("block", "low", "high").alias("bound")).groupBy("share").agg(F.collect_list("bound").alias("bounds"))
    asking = groups.select("home", "own_labels", "own_vectors", "owner", "least", "most", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"))
    wanted = stored(asking.join(bounds, "share").drop("share").mapInArrow(choose, "home long, block long"), "blocks-to-read")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                window, row, score = matches(batch, k, same, count)
                home = np.full(len(window), batch.column("home")[k].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(window.astype(np.int32)), pa.array(numbers(batch.column("ids")[k])[row]), pa.array(score)], ["home", "window", "id", "score"])

    found = wanted.join(groups, "home").join(data, "block").mapInArrow(read, "home long, window int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("home", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(table: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``table (vec_id, label, embedding, anchor)`` whose ``anchor`` is true.

    Scores are inner products of the vectors, with components rounded down to floor(scale * x).
    An anchor's positives are its ``positives`` best other rows with its label. For each of
    them, the ``negatives`` best rows with another label are returned that score from
    ``least`` to ``most`` per cent of the positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``. Equal scores go by id.

    Labels are whole numbers. Rows with a null id, label or vector, or with a vector that
    can't be used (see ``whole_vectors``), take no part; a null ``anchor`` counts as false.
    Repeated rows count one by one. Anchors without positives, and positives without a row
    in their window, have no result. More columns are dropped.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.coalesce("anchor", F.lit(False)).alias("anchor"), "embedding"]
    rows = whole_vectors(table.select(columns).where("vec_id is not null and label is not null"), scale)
    blocks = blocks_of(rows)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchors of each block, each with one window that any score fits."""
        for batch in batches:
            for k in range(len(batch)):
                at = np.flatnonzero(numbers(batch.column("anchors")[k]))
                if len(at):
                    ids, labels = (numbers(batch.column(c)[k]) for c in ("ids", "labels"))
                    vectors = matrix(batch.column("vectors")[k], len(ids))[at]
                    n = np.arange(len(at), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("block").slice(k, 1), pa.array([vectors.tobytes()]), *(as_lists(x[None]) for x in (ids[at], labels[at], at.astype(np.int32), n, np.full(len(n), LOWEST), np.full(len(n), HIGHEST)))],
                        ["home", "own_vectors", "own_ids", "own_labels", "at", "owner", "least", "most"])

    anchors = stored(blocks.select("block", "ids", "labels", "anchors", "vectors").mapInArrow(
        gather, "home long, own_vectors binary, own_ids array<long>, own_labels array<long>, at array<int>, owner array<int>, least array<long>, most array<long>"), "anchors")
    score = F.col("score").cast("decimal(20,0)")
    low, high = F.ceil(score * F.lit(Decimal(least) / 100)), F.floor(score * F.lit(Decimal(most) / 100))
    best = stored(search(anchors, blocks, True, positives).withColumns({"least": low.cast("long"), "most": high.cast("long")}), "positives")
    windows = best.where("least <= most").groupBy("home").agg(F.sort_array(F.collect_list(F.struct(F.col("window").alias("owner"), "rank", "id", "score", "least", "most"))).alias("windows"))
    groups = stored(anchors.drop("owner", "least", "most").join(windows, "home").select("*", *(F.col(f"windows.{c}").alias(c) for c in ("owner", "least", "most"))), "windows")
    found = search(groups.drop("windows"), blocks, False, negatives).withColumnRenamed("home", "group")
    positive = F.col("windows")[F.col("window")]
    return found.join(groups.select("home", "own_ids", "windows"), F.col("group") == F.col("home")).select(
        F.col("own_ids")[positive["owner"]].alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
