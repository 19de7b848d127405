"""Jobs that split what one task could not hold, against their plain versions."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from qosmos.operators import windows
from qosmos.schema import EXPORT_COLUMNS
from qosmos.sources import export


@pytest.mark.parametrize("share", [0.0, 0.2, 1.1])
def test_sparse_indicators_equal_columns(spark, share):
    """Whatever share of the values is broadcast, the indicators are those of one column per value."""
    rows = [("a", "x", 1), ("a", None, 1), ("b", "", 1), (None, "x", 1), ("new", "y", 0), ("a", "x", 1), (None, None, 0)]
    df = spark.createDataFrame(rows, "p string, q string, fit int")
    places = windows.category_places(df, ["p", "q"], F.col("fit") == 1)
    names = {r["place"]: (r["column"], r["value"]) for r in places.collect()}
    assert names == dict(enumerate([("p", "a"), ("p", "b"), ("q", ""), ("q", "x")]))
    got = windows.one_hot_sparse(df, ["p", "q"], places, share).collect()
    assert sorted(map(str, ((r["p"], r["q"], r["fit"]) for r in got))) == sorted(map(str, rows))
    for r in got:
        assert [names[i] for i in r["active"]] == [(c, r[c]) for c in ("p", "q") if (c, r[c]) in names.values()]


def test_only_the_newest_export_is_read(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for at, (name, cluster) in enumerate({"a/old.csv": "c1", "a/b/new.csv": "c2", "note.txt": "c3"}.items()):
        fields = ["2026-03-02 10:00:00", cluster, *[""] * (len(EXPORT_COLUMNS) - 2)]
        (tmp_path / name).write_text(";".join(EXPORT_COLUMNS) + "\n" + ";".join(fields) + "\n")
        os.utime(tmp_path / name, (1_700_000_000 + at, 1_700_000_000 + at))
    assert [r["cluster"] for r in export.read_latest_export(spark, str(tmp_path)).collect()] == ["c2"]
    with pytest.raises(FileNotFoundError):
        export.read_latest_export(spark, str(tmp_path), ".tsv")
