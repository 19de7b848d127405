"""Quality of documents: statistics of their texts, plain rules on them, and boosted trees that weigh them together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import run_hashes, slices, word_hashes

#: Labelled documents that the trees are fitted on, at most.
SAMPLE = 20_000
#: Words in a window that counts as repeated if the text has it twice.
WINDOW = 5
#: Text handled at once inside a task.
PART_BYTES = 2 << 20
#: Statistics of a text, in the order of their columns.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks", "n_calls", "n_echoes"]
#: What the trees look at, and whether more of it can only lower (-1) the quality or may do either (0).
FEATURES = {
    "length": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated runs": -1, "words in a line": 0,
    "capitals": 0, "digits": 0, "punctuation": 0, "exclamation marks": -1, "echoed words": -1,
}


def byte_kinds() -> np.ndarray:
    """A bit for each kind of character that a byte starts: in words, symbols, capitals, digits, marks, exclamation marks."""
    kinds = np.zeros(256, np.uint8)
    for bit, members in enumerate([b"", b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b".,;:!?", b"!"]):
        kinds[list(members)] |= 1 << bit
    starts = np.arange(256)
    kinds[(starts & 0xC0 != 0x80) & (starts != 32) & ((starts < 9) | (starts > 13))] |= 1  # one byte of each character
    return kinds


KINDS = byte_kinds()


def per_text(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many hits lie between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])[offsets])


def text_counts(texts: pa.Array) -> np.ndarray:
    """COUNTS of each text, one row each."""
    texts = pa.concat_arrays([texts])  # offsets from zero
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else np.zeros(1, np.int32)
    kinds = KINDS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)] if len(texts) else np.empty(0, np.uint8)
    chars, symbols, capitals, digits, marks, calls = (per_text(kinds & (1 << bit) > 0, offsets) for bit in range(6))

    lists = pc.ascii_split_whitespace(texts)
    flat, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(flat), 0)
    coded, rows = flat.filter(real).dictionary_encode(), rows.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    n_words = np.bincount(rows, minlength=len(texts))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    echoes = np.bincount(rows[1:][(codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])], minlength=len(texts))

    runs = run_hashes(word_hashes(coded), WINDOW)
    at = np.flatnonzero(rows[:len(runs)] == rows[WINDOW - 1:]) if len(runs) else np.empty(0, np.int64)
    order = at[np.lexsort((runs[at], rows[at]))]
    alike = (runs[order[1:]] == runs[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    again = order[np.concatenate([alike, [False]]) | np.concatenate([[False], alike])] if len(order) else order
    cover = np.zeros(len(rows) + WINDOW, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    repeated = np.bincount(rows[np.cumsum(cover)[:len(rows)] > 0], minlength=len(texts))

    lists = pc.split_pattern(texts, "\n")
    flat, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    lines, rows = flat.filter(real).dictionary_encode(), rows.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = np.bincount(rows, minlength=len(texts))
    different = np.unique(rows * (len(lines.dictionary) + 1) + lines.indices.to_numpy(zero_copy_only=False)) // (len(lines.dictionary) + 1)
    copies = n_lines - np.bincount(different, minlength=len(texts))
    return np.column_stack([n_words, chars, symbols, copies, repeated, n_lines, capitals, digits, marks, calls, echoes]).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES from COUNTS: shares of words, characters or lines."""
    n, chars, symbols, copies, repeated, lines, capitals, digits, marks, calls, echoes = counts.T.astype(np.float64)
    n, chars, lines = np.maximum(n, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack([np.log1p(n), chars / n, symbols / chars, copies / lines, repeated / n, n / lines, capitals / chars, digits / chars, marks / n, calls / n, echoes / n])


@dataclass(frozen=True)
class Trees:
    """Trees of one depth as arrays: node k of a tree leads to 2k + 1 and, above its threshold, to 2k + 2; then to the leaves."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        trees, inner = self.feature.shape
        each, tree = np.arange(len(x))[:, None], np.arange(trees)
        node = np.zeros((len(x), trees), np.int64)
        while inner and trees and (node < inner).any():
            node = 2 * node + 1 + (x[each, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 80, depth: int = 3, rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> Trees:
    """Boosts trees on the log loss of ``good``, by sums over at most ``bins`` ranges of each feature.

    Where a sign is -1 or 1, the result never rises, or never falls, with that feature:
    splits against it are refused, and what lies below a split stays on its side of the
    middle between both values.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    cells = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T, strict=True)])
    share = np.clip(good.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(len(x), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = good - p, p * (1 - p)
        node, bounds = np.zeros(len(x), np.int64), {0: (-np.inf, np.inf)}
        for k in range(inner):
            here = np.flatnonzero(node == k)
            low, high = bounds[k]
            value = lambda g, h, low=low, high=high: np.clip(g / (h + penalty), low, high)
            gain = lambda g, h, v: g * v - 0.5 * (h + penalty) * v * v
            g, h = slope[here].sum(), bend[here].sum()
            own = float(value(g, h))
            best, middle = (1e-3 + gain(g, h, own), None), own
            for f, sign in enumerate(signs):
                if not len(cuts[f]):
                    continue
                left_g = np.cumsum(np.bincount(cells[here, f], slope[here], len(cuts[f]) + 1))[:-1]
                left_h = np.cumsum(np.bincount(cells[here, f], bend[here], len(cuts[f]) + 1))[:-1]
                left, right = value(left_g, left_h), value(g - left_g, h - left_h)
                score = gain(left_g, left_h, left) + gain(g - left_g, h - left_h, right)
                score[(sign * (right - left) < 0) | (left_h < 1) | (h - left_h < 1)] = -np.inf
                cut = int(score.argmax())
                if score[cut] > best[0]:
                    best, middle = (float(score[cut]), (f, cut)), float(left[cut] + right[cut]) / 2
            sides = [(low, high), (low, high)]
            if best[1] is None:
                node[here] = 2 * k + 1
            else:
                f, cut = best[1]
                feature[tree, k], threshold[tree, k] = f, cuts[f][cut]
                node[here] = 2 * k + 1 + (cells[here, f] > cut)
                if signs[f]:
                    sides = [(low, middle), (middle, high)][::signs[f]]
            for side, bound in enumerate(sides):
                child = 2 * k + 1 + side
                bounds[child] = bound
        for k in range(inner + 1):
            here = node == inner + k
            leaf[tree, k] = rate * np.clip(slope[here].sum() / (bend[here].sum() + penalty), *bounds[inner + k])
        total += leaf[tree, node - inner]
    return Trees(start, feature, threshold, leaf)


def counted(docs: DataFrame, model: Trees | None = None) -> DataFrame:
    """COUNTS of each text in ``docs (doc_id, text, ...)``, and its ``quality`` if there is a model, in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", PART_BYTES):
                counts = text_counts(texts)
                quality = shared.value.probability(features(counts)) if shared.value else np.zeros(len(counts))
                yield pa.RecordBatch.from_arrays([*part.select(others).columns, *map(pa.array, counts.T), pa.array(quality)], [*others, *COUNTS, "quality"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(count, ", ".join([*kinds, *(f"{c} long" for c in COUNTS), "quality double"]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fits the trees on at most ``sample`` documents of ``labels (doc_id, quality)``, quality being 0 or 1.

    The documents with the smallest hashes of their ids are taken. Executors count; the
    driver gets the statistics of the sample. Rows with a null in either column are passed
    over; a document with several labels has its highest. If all labels are alike, or there
    are none, every document gets the same quality.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    data = counted(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("quality").toPandas().sort_values(["doc_id", *COUNTS])
    good = data["good"].to_numpy(np.float64)
    if not len(data) or good.min() == good.max():
        return Trees(-30.0 if len(data) and not good.any() else 30.0, np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)))
    return fit_trees(features(data[COUNTS].to_numpy()), good, list(FEATURES.values()))


def judge_quality(docs: DataFrame, model: Trees, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Statistics and verdict for each row of ``docs (doc_id, text)``, by its whole text.

    ``base_failed`` is true for fewer than ``least_words`` words, or if more than
    ``most_repeated`` per cent of them lie in runs of five words that the text repeats.
    ``kept`` is true for the others if the trees find good quality likelier than not.
    Null and empty texts have no words and fail. Repeated rows and null ids stay; more
    columns are dropped.
    """
    found = counted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
