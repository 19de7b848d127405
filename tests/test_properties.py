"""Properties of the blocked sequence helpers on random inputs (hypothesis)."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qosmos.operators import sequence

values = st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False))
series_strategy = st.lists(st.lists(values, min_size=1, max_size=25), min_size=1, max_size=3)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=series_strategy, width=st.integers(min_value=1, max_value=7))
def test_scan_equals_pandas_for_any_block_width(spark, series, width):
    rows = [(f"k{k}", t, v) for k, vals in enumerate(series) for t, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "key string, t long, v double")
    d = sequence.scan(df, ["key"], [F.col("t").asc()], F.floor(F.col("t") / width), fill=["v"], lag=["v"],
                      lead=["v"], length=True)
    d = d.withColumn("fwd", sequence.interpolated("v")).withColumn("both", sequence.interpolated("v", backfill=True))
    got = {(r["key"], r["t"]): r for r in d.collect()}
    for k, vals in enumerate(series):
        s = pd.Series(vals, dtype=float)
        fwd = s.interpolate(method="linear", limit_direction="forward")
        both = s.interpolate(method="linear", limit_direction="both")
        for t, v in enumerate(vals):
            r = got[(f"k{k}", t)]
            assert r["_rn"] == t and r["_n"] == len(vals)
            for name, exp in (("fwd", fwd[t]), ("both", both[t])):
                if math.isnan(exp):
                    assert r[name] is None
                else:
                    assert math.isclose(r[name], exp, rel_tol=1e-9, abs_tol=1e-9)
            assert r["_prev_exists"] == (t > 0)
            assert r["_prev_v"] == (vals[t - 1] if t > 0 else None)
            assert r["_next_exists"] == (t < len(vals) - 1)
            assert r["_next_v"] == (vals[t + 1] if t < len(vals) - 1 else None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=1, max_value=40), size=st.integers(min_value=1, max_value=6),
       block=st.integers(min_value=1, max_value=9))
def test_sliding_windows_cover_every_start_once(spark, n, size, block):
    df = spark.createDataFrame([("k", i, float(i)) for i in range(n)], "key string, _rn long, v double")
    w = sequence.sliding_windows(df, ["key"], size, ["v"], block_rows=block).collect()
    got = sorted((r["start"], tuple(x["v"] for x in r["_w"])) for r in w)
    assert got == [(s, tuple(float(i) for i in range(s, s + size))) for s in range(n - size + 1)]


def test_results_ignore_input_partitioning(spark):
    import os

    from qosmos.operators import aggregate, clean, prepare

    tel = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "telemetry.parquet"))
    jobs = {
        "interpolate_fill": clean.interpolate_fill,
        "frame_rate": clean.frame_rate,
        "dedup": clean.dedup_ordered,
        "summary": aggregate.qos_summary,
        "training_set": prepare.training_set,
    }
    def rows(df):
        # Sums may add in another order across partitions; compare to 9 significant digits.
        def norm(v):
            return float(f"{v:.9g}") if isinstance(v, float) and v == v else v
        return sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())

    for name, job in jobs.items():
        assert rows(job(tel.repartition(1))) == rows(job(tel.repartition(37))), name
