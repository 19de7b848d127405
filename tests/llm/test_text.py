"""Helpers of the text operators."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from qosmos.llm.text import slices, stored


def own_mb():
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_freed_memory_goes_back_after_each_slice():
    blocks = [np.ones(12_000) for _ in range(3_000)]  # too small for pages of their own
    last = blocks.pop()
    full = own_mb()
    del blocks
    for _ in slices(pa.record_batch({"text": ["a text"]}), "text"):
        pass
    assert own_mb() < full - 200
    assert last.sum() == 12_000


def test_stored_places_take_little_room(spark):
    places = spark.range(200_000, numPartitions=1).selectExpr("(id div 100 << 40) + id % 100 * 7 AS at")
    files = stored(places, "test-places").inputFiles()
    data = [pq.ParquetFile(f.removeprefix("file:").replace("///", "/")).metadata.row_group(0).column(0) for f in files]
    assert data and all(d.compression == "ZSTD" for d in data)
