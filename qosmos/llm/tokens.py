"""Encoding texts with a ready tokenizer, and token files that can be read in parts."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qosmos.llm.text import slices, stored, strings
from qosmos.sources.tables import output_dir

#: Pieces of text whose tokens a worker remembers, 16 bytes and their ids each.
REMEMBERED = 1_500_000
#: Pieces encoded in one call; the library is slower on longer texts.
TOGETHER = 50
#: Texts with any of these are encoded in one go: runs of white space, blanks other than the
#: space and line feed, and what may start a special token.
UNEVEN = r"[ \n][ \n]|[\x00-\x09\x0B-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|<\|"

#: Letters, digits and signs next to each other, to find out whether a tokenizer parts them.
MIXED = "It's (re)done: 12ab3 x.5,\n\"you're\" -z!\n9 a_b 7% ok.\nOn"


def _cuts() -> np.ndarray:
    """Whether a text is cut between two neighbouring bytes, by ``256 * first + second``."""
    kind = np.zeros(256, np.int8)  # bytes of other characters may belong to any kind, so they are never cut off
    kind[33:127] = 3
    for signs, own in ((string.ascii_letters, 1), (string.digits, 2)):
        kind[list(signs.encode())] = own
    first, second = np.arange(256)[:, None], np.arange(256)
    differ = (kind[first] != kind[second]) & (kind[first] > 0) & (kind[second] > 0) & (first != ord("'"))  # 's and 't stay whole
    return (differ | (first == ord("\n")) | (second == ord("\n")) | (second == ord(" "))).ravel()


CUTS = _cuts()


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and the number of pieces before each text and after the last.

    Pieces are words with the space before them, numbers, signs and line ends.
    """
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    signs = np.frombuffer(data or b"", np.uint8)[:bounds[-1]]
    starts = np.ones(len(signs) + 1, bool)
    starts[:bounds[0]] = False
    starts[1:-1] = CUTS[(signs[:-1].astype(np.uint16) << 8) | signs[1:]]
    starts[bounds] = True
    at = np.flatnonzero(starts).astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), data), np.searchsorted(at, bounds)


class Encoder:
    """Encodes many texts with one tokenizer file, each distinct piece of text once.

    Most BPE tokenizers part words, numbers and signs before they merge anything, so the
    ids of a text are those of its pieces, one after the other. A worker keeps the ids of
    the pieces it has met, by a 128-bit hash. A tokenizer that merges across pieces gets
    every text whole.
    """

    _open: dict[str, Encoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        # A text between line ends with an id of its own tells apart pieces that are encoded together.
        self.mark, self.mark_id = next(((m, own[0]) for m in ("\n", "\n|\n") if len(own := self._ids([m])[0]) == 1), ("", -1))
        self._forget()
        self.parted = True
        self.parted = np.array_equal(self.encode(pa.array([MIXED]))[1], self._ids([MIXED])[0])
        self._forget()

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder for a file; later tasks find what earlier ones have encoded."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _forget(self) -> None:
        self.keys = np.empty((0, 2), np.uint64)  # sorted by the first half of the hash
        self.starts, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, texts: list[str], together: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids.

        ``together`` encodes many texts in one call, with marks between them. If a text holds
        the mark's id itself, its neighbours and it are encoded one by one.
        """
        lengths, ids = np.empty(len(texts), np.int64), []
        for at in range(0, len(texts), TOGETHER):
            part = texts[at:at + TOGETHER]
            if together:
                joined = self._ids([self.mark.join([*part, ""])])[0]
                marks = np.flatnonzero(joined == self.mark_id)
                if len(marks) == len(part):
                    lengths[at:at + len(part)] = np.diff(marks, prepend=-1) - 1
                    ids.append(np.delete(joined, marks))
                    continue
            own = self._ids(part)
            lengths[at:at + len(own)] = [len(i) for i in own]
            ids += own
        return lengths, np.concatenate(ids) if ids else np.empty(0, np.uint32)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the remembered ones, -1 for a new one. Sorted hashes are found fastest."""
        if not len(self.keys):
            return np.full(len(hashes), -1, np.int64)
        at = np.minimum(np.searchsorted(self.keys[:, 0], hashes[:, 0]), len(self.keys) - 1)
        return np.where((self.keys[at] == hashes).all(axis=1), at, -1)

    def _pieces(self, pieces: list[str]) -> np.ndarray:
        """The place of each piece's ids, after encoding the new ones."""
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pieces)), np.uint64).reshape(-1, 2)
        by_hash = np.argsort(hashes[:, 0])
        hashes = hashes[by_hash]
        at = self._known(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            if len(self.keys) + len(new) > REMEMBERED:
                self._forget()
                new = np.arange(len(pieces))
            texts = [pieces[i] for i in by_hash[new].tolist()]
            blank = np.array([not t or t.isspace() for t in texts])
            new = np.concatenate([new[blank], new[~blank]])  # white space would run into the marks
            own = [self._encoded(list(compress(texts, blank))), self._encoded(list(compress(texts, ~blank)), together=bool(self.mark))]
            lengths, ids = (np.concatenate(x) for x in zip(*own, strict=True))
            starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
            keys = np.concatenate([self.keys, hashes[new]])
            order = np.argsort(keys[:, 0], kind="stable")
            self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])
            self.starts, self.lengths = np.concatenate([self.starts, starts])[order], np.concatenate([self.lengths, lengths])[order]
            at = self._known(hashes)
        places = np.empty(len(pieces), np.int64)
        places[by_hash] = at
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(bounds, ids)``: text i has ``ids[bounds[i]:bounds[i + 1]]``."""
        uneven = pc.match_substring_regex(texts, UNEVEN if self.parted else "")
        even = pc.if_else(uneven, "", texts)
        pieces, before = cut(even)
        coded = pieces.dictionary_encode()
        at = self._pieces(strings(coded.dictionary))[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[at].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[before]
        whole = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if not len(whole):
            return bounds, ids
        own, more = self._encoded([texts[int(i)].as_py() for i in whole])
        parts = np.split(ids, bounds[1:-1])
        for i, part in zip(whole, np.split(more, np.cumsum(own)[:-1]), strict=True):
            parts[i] = part
        return np.concatenate([[0], np.cumsum([len(p) for p in parts])]), np.concatenate(parts)


def with_end(bounds: np.ndarray, ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds the end-of-document id to every text."""
    return bounds + np.arange(len(bounds)), np.insert(ids, bounds[1:], end)


def crc32(ids: np.ndarray) -> int:
    """The checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_documents(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs (doc_id, text)``: the ids of the whole text, then ``end``.

    A null text counts as empty and has the end id only. Repeated rows and null ids stay
    as they are; other columns are dropped. ``tokenizer`` is a file of the tokenizers
    library that every worker can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                bounds, ids = with_end(*Encoder.of(tokenizer).encode(texts), end)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encodes documents and writes them as ORC files in ascending doc_id order.

    Each file holds a range of doc_ids, sorted, so the statistics of its stripes and row
    groups and the Bloom filter on doc_id let a reader skip all but the wanted parts.
    Ids are run-length encoded integers. Null doc_ids come first; repeated ids stand together.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (encode_documents(ordered, tokenizer, end).write
     .option("orc.compress", "ZSTD").option("orc.stripe.size", 64 << 20).option("orc.row.index.stride", 10_000)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` from token files; filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for token rows, in the order of doc_id.

    ``start`` counts the ids of all documents before. Rows are summed in ranges of doc_id
    first, so no task sees more than its range and the totals of the ranges. Rows that
    repeat a doc_id follow each other in the order of their checksums.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                pa.array([crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())],
                ["doc_id", "n_tokens", "ids_crc32"])

    # Stored before the range shuffle, which reads its input twice: once to find the ranges.
    measured = stored(tokens.mapInArrow(measure, "doc_id long, n_tokens long, ids_crc32 long"), "token-sizes")
    sizes = stored(measured.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "token-ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"), "n_tokens", "ids_crc32"))


def token_files(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Writes the token files of a corpus to the shared folder and returns the index read back from them."""
    spark = docs.sparkSession
    path = output_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer, end)
    return token_index(read_tokens(spark, path))
