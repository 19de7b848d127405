"""Linking near-duplicate sets: buckets of equal signature bands, exact checks, connected components.

Items are distinct sets, each with an integer node id. Items whose signatures agree in a
band share a bucket. Comparing every pair of a bucket would cost the square of a group of
copies, so each bucket first compares its members with one hub. Members that aren't similar
to their hub may still be similar to others around it. Those pairs are decided by how the
sets differ from the hub, a few elements each, in blocks of bounded size; only links leave
a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import stored

#: Parts into which the partners of one hub are dealt.
PARTS = 16
#: Members of a hub in one block.
BLOCK = 500


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node in ``links (a, b)``; label is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to its smallest neighbour. The rounds grow with the logarithm
    of the longest chain, and no step gathers a component in one place.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == mark or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
        mark = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(low).distinct(), "links")


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compares the sets ``(node, items)`` of pairs ``(a, b)``: adds ``size`` (of a), ``similar`` and ``delta``, the elements in one set only.

    ``b`` may be a hub with very many partners: its set is copied to PARTS parts at most,
    so its pairs spread over as many tasks.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(PARTS)))
    hubs = dealt.select("b", "part").distinct().join(sets.select(F.col("node").alias("b"), F.col("items").alias("right")), "b")
    both = dealt.join(sets.select(F.col("node").alias("a"), F.col("items").alias("left")), "a").join(hubs, ["b", "part"])
    apart = both.select("a", "b", F.size("left").alias("size"), (F.size("left") + F.size("right")).alias("sum"),
                        F.concat(F.array_except("left", "right"), F.array_except("right", "left")).alias("delta"))
    # |a & b| = (sum - |delta|) / 2 and |a | b| = (sum + |delta|) / 2
    return apart.select("a", "b", "size", (100 * (F.col("sum") - F.size("delta")) >= percent * (F.col("sum") + F.size("delta"))).alias("similar"), "delta")


def links_in_block(members: list[dict], percent: int) -> list[tuple[int, int]]:
    """The similar pairs with different labels among the outliers and the other members of one block."""
    left, right = [m for m in members if m["outlier"]], [m for m in members if not m["outlier"]]
    sizes = [np.array([len(m["delta"]) for m in side]) for side in (left, right)]
    flat = [np.array([e for m in side for e in m["delta"]], np.int64) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes, strict=True)]
    order = np.argsort(flat[1], kind="stable")
    first, last = (np.searchsorted(flat[1][order], flat[0], side=s) for s in ("left", "right"))
    n = last - first
    partner = owner[1][order][np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
    common = np.bincount(np.repeat(owner[0], n) * len(right) + partner, minlength=len(left) * len(right)).reshape(len(left), len(right))
    apart = sizes[0][:, None] + sizes[1] - 2 * common
    total = np.array([m["size"] for m in left])[:, None] + np.array([m["size"] for m in right])
    other = np.array([m["label"] for m in left])[:, None] != np.array([m["label"] for m in right])
    return [(left[i]["a"], right[j]["a"]) for i, j in np.argwhere(other & (100 * (total - apart) >= percent * (total + apart))).tolist()]


def around_hubs(spokes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """The links ``(a, b)`` between members of the same hub that are in different components so far."""
    placed = (spokes.join(labels.withColumnRenamed("node", "a"), "a", "left").withColumn("label", F.coalesce("label", "a"))
              .join(labels.select(F.col("node").alias("b"), F.col("label").alias("hub_label")), "b", "left")
              .withColumn("outlier", F.col("label") != F.coalesce("hub_label", "b")))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    counts = (placed.groupBy("b").agg(F.count_if("outlier").alias("n_out"), F.count("*").alias("n")).where("n_out > 0 and n > 1")
              .select("b", blocks(F.col("n_out")).alias("rows"), blocks(F.col("n")).alias("columns")))
    dealt = placed.join(counts, "b")
    own = lambda n: F.pmod(F.xxhash64("a"), F.col(n)).cast("int")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    outliers = dealt.where("outlier").select("b", own("rows").alias("row"), to_all("columns").alias("column"), F.lit(True).alias("outlier"), "a", "label", "size", "delta")
    everyone = dealt.select("b", to_all("rows").alias("row"), own("columns").alias("column"), F.lit(False).alias("outlier"), "a", "label", "size", "delta")
    grouped = outliers.union(everyone).groupBy("b", "row", "column").agg(F.collect_list(F.struct("outlier", "a", "label", "size", "delta")).alias("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                found = links_in_block(members.as_py(), percent)
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return grouped.select("members").mapInArrow(search, "a long, b long")


def link_similar(items: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``(node, label)`` for the items that have a near-duplicate; label is the smallest node of the component.

    ``items`` has ``node`` and ``bands`` (hashes that equal sets and most similar sets
    share); nodes are distinct. ``sets_of`` returns
    ``(node, items)`` for a table of nodes; it is asked only for those that share a bucket.
    """
    buckets = items.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    sets = stored(sets_of(members.select("node").distinct()), "sets")
    # The hub of a bucket is the member that shares buckets with most others: of a text and its edited copies, the text.
    weight = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = (members.join(weight, "node").groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "node")).alias("hub"))
            .select("bucket", F.col("hub.node").alias("b")))
    pairs = members.join(hubs, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    spokes = stored(compare(pairs, sets, percent), "spokes")
    found = spokes.where("similar").select("a", "b")
    labels = components(found)
    more = stored(around_hubs(spokes, labels, percent), "links")
    return labels if more.isEmpty() else components(found.union(more))
