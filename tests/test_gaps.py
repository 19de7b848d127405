"""Gaps in series whose rows stand for several."""

import datetime as dt

from pyspark.sql import functions as F

from qosmos.operators import sequence
from qosmos.operators.prepare import inference_series
from qosmos.schema import EXPORT_COLUMNS


def test_positions_count_the_rows_that_a_row_stands_for(spark):
    rows = [("a", 1, 2, 1.0), ("a", 2, 3, None), ("a", 70, 1, 7.0), ("a", 71, 2, None)]
    d = spark.createDataFrame(rows, "k string, t int, n int, v double")
    d = sequence.scan(d, ["k"], [F.col("t").asc()], F.floor(F.col("t") / 60), fill=["v"], weight="n")
    got = {r["t"]: (r["_rn"], r["v"]) for r in d.withColumn("v", sequence.interpolated("v", weight="n")).collect()}
    # Rows 0 and 1 have 1.0, rows 2 to 4 are 2.5, 4.0 and 5.5, row 5 has 7.0.
    assert got == {1: (0, 1.0), 2: (2, 4.0), 70: (5, 7.0), 71: (6, 7.0)}


def test_gaps_follow_the_positions_of_pipeline_rows(spark):
    kinds = {"timestamp": "timestamp", "cluster": "string", "pipeline_id": "string", "pipelines_status_start_time": "timestamp"}
    schema = ", ".join(f"{c} {kinds.get(c, 'double')}" for c in EXPORT_COLUMNS) + ", exported_at timestamp, source_file string"
    at = dt.datetime(2026, 3, 2)
    rows = [{"timestamp": at + dt.timedelta(seconds=30 * (i // 4)), "cluster": "c", "pipeline_id": str(i % 4) if i % 4 else None, "exported_at": at,
             "source_file": "f", "node_cpu_usage": float(i) if i in (0, 8) else None} for i in range(12)]
    got = inference_series(spark.createDataFrame([tuple(r.get(f.split()[0]) for f in schema.split(", ")) for r in rows], schema)).orderBy("timestamp").collect()
    # The gap's three pipeline rows are a quarter, a half and three quarters of the way from 0 to 8.
    assert [(r["number_pipelines"], r["node_cpu_usage"]) for r in got] == [(3, 0.0), (3, 4.0), (3, 8.0)]
