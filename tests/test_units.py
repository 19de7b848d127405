"""Operators on small inputs built here, with odd rows (NULL, NaN, repeats, resets, ties).

Series cross hour boundaries or use tiny blocks, so the block stitching in
``sequence.scan`` and ``sliding_windows`` is exercised, and results are compared with
hand-worked values or a brute-force pandas computation.
"""

import datetime as dt
import glob
import math
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from qosmos.functions.scalar import qos_score
from qosmos.operators import archive, clean, decide, evaluate, forecast, prepare, runs, sequence, windows
from qosmos.schema import TELEMETRY_COLUMNS
from qosmos.streaming import jobs as sj

T0 = dt.datetime(2026, 3, 2, 0, 58, 0)
TELEMETRY_SCHEMA = (
    "timestamp timestamp, cluster string, pipeline_id string, pipelines_status_avg_fps double, "
    "pipelines_status_avg_pipeline_latency double, pipelines_status_count_pipeline_latency double, "
    "pipelines_status_elapsed_time double, pipelines_status_frame_count double, "
    "pipelines_status_realtime_pipeline_latency double, pipelines_status_start_time timestamp, "
    "pipelines_status_sum_pipeline_latency double, pipelines_status_idelta_fps double, node_cpu_usage double, "
    "node_mem_usage double, pipelines_server_cpu_usage double, pipelines_server_mem_usage double, "
    "source_file string, exported_at timestamp"
)


def telemetry(spark, rows):
    """Telemetry rows from dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in TELEMETRY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TELEMETRY_SCHEMA)


def node_row(i, cpu, cluster="c1", step_s=30):
    ts = T0 + dt.timedelta(seconds=step_s * i)
    return {"timestamp": ts, "cluster": cluster, "node_cpu_usage": cpu, "node_mem_usage": 1.0,
            "pipelines_server_cpu_usage": 1.0, "pipelines_server_mem_usage": 1.0,
            "source_file": f"f{i // 3}", "exported_at": ts + dt.timedelta(minutes=5)}


def test_interpolate_forward_crosses_hours(spark):
    vals = [None, 1.0, None, float("nan"), 7.0, None]
    rows = [node_row(i, v) for i, v in enumerate(vals)]
    out = clean.interpolate_forward(telemetry(spark, rows)).orderBy("timestamp").collect()
    assert [r["node_cpu_usage"] for r in out] == [1.0, 3.0, 5.0, 7.0, 7.0]


def test_interpolate_fill(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    rows = [node_row(i, v) for i, v in enumerate(vals)]
    out = clean.interpolate_fill(telemetry(spark, rows)).orderBy("timestamp").collect()
    assert [r["node_cpu_usage"] for r in out] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_frame_rate_with_restart_and_stall(spark):
    frames = [0, 10, 20, 20, 5]
    elapsed = [0, 1, 1, 1, 2]
    rows = []
    for i, (f, e) in enumerate(zip(frames, elapsed)):
        ts = T0 + dt.timedelta(seconds=30 * i)
        rows.append({"timestamp": ts, "cluster": "c1", "pipeline_id": "p1", "pipelines_status_frame_count": float(f),
                     "pipelines_status_elapsed_time": float(e), "source_file": "f", "exported_at": ts})
    rows.append({"timestamp": T0, "cluster": "c1", "pipeline_id": "p2", "pipelines_status_frame_count": 3.0,
                 "pipelines_status_elapsed_time": None, "source_file": "f", "exported_at": T0})
    out = clean.frame_rate(telemetry(spark, rows)).orderBy("pipeline_id", "timestamp").collect()
    assert [r["fps"] for r in out] == [0.0, 10.0, 0.0, 0.0, -15.0, 0.0]


def test_qos_score_examples(spark):
    pairs = [(30.0, 0.001, 1.0), (25.0, 0.1005, 0.5), (20.0, 0.2, 0.0), (31.0, 0.01, 0.0), (25.0, 0.21, 0.0),
             (None, 0.1, None), (float("nan"), 0.1, None)]
    df = spark.createDataFrame([(f, lat) for f, lat, _ in pairs], "f double, l double")
    got = [r[0] for r in df.select(qos_score(F.col("f"), F.col("l"))).collect()]
    for g, (_, _, e) in zip(got, pairs):
        assert (g is None and e is None) or math.isclose(g, e, abs_tol=1e-12)


def test_gate_complete_examples(spark):
    rows = [node_row(i, 1.0, "a", 30) for i in range(10)]
    rows += [node_row(i, 1.0, "b", 60) for i in range(9)]
    rows += [node_row(i, 1.0, "c", 15) for i in range(10)]
    rows += [node_row(0, 1.0, "a", 30)]  # a repeated timestamp counts once
    rep = {r["cluster"]: r["kept"] for r in clean.gate_complete_report(telemetry(spark, rows)).collect()}
    assert rep == {"a": True, "b": False, "c": False}


def prepare_agg(spark, rows):
    from qosmos.operators.aggregate import aggregate_cluster

    return aggregate_cluster(telemetry(spark, rows))


def load(spark, n, series_id="s", f=lambda i: float(i), start=dt.datetime(2025, 1, 1)):
    rows = [(series_id, start + dt.timedelta(hours=i), *[f(i)] * 7) for i in range(n)]
    return spark.createDataFrame(rows, "series_id string, date timestamp, hufl double, hull double, mufl double, "
                                       "mull double, lufl double, lull double, ot double")


def test_split_overlap_bounds(spark):
    out = windows.split_overlap(load(spark, 90), 10).groupBy("split").agg(F.min("row"), F.max("row")).collect()
    got = {r[0]: (r[1], r[2] + 1) for r in out}
    assert got == {"train": (0, 62), "validation": (52, 72), "test": (62, 90)}


def test_seq2seq_window_count_and_contents(spark):
    w = windows.windows_seq2seq(load(spark, 20)).orderBy("start").collect()
    assert len(w) == 8
    assert w[0]["x"] == [float(i) for i in range(10)]
    assert w[0]["y"] == [float(i) for i in range(4, 13)]


def test_sliding_windows_small_blocks_match_brute_force(spark):
    random.seed(3)
    data = [("k", i, None if random.random() < 0.1 else float(i)) for i in range(57)]
    data += [("h", i, float(-i)) for i in range(23)]
    df = spark.createDataFrame(data, "key string, _rn long, v double")
    w = sequence.sliding_windows(df, ["key"], 4, ["v"], block_rows=5)
    got = {(r["key"], r["start"]): [x["v"] for x in r["_w"]] for r in w.collect()}
    exp = {}
    for k in ("k", "h"):
        vals = [v for kk, _, v in data if kk == k]
        for s in range(len(vals) - 3):
            exp[(k, s)] = vals[s:s + 4]
    assert got == exp


def test_scan_matches_pandas_with_tiny_blocks(spark):
    rng = np.random.default_rng(0)
    n = 40
    vals = [None if rng.random() < 0.4 else float(rng.normal()) for _ in range(n)]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(vals)], "key string, t long, v double")
    d = sequence.scan(df, ["key"], [F.col("t").asc()], F.floor(F.col("t") / 3), fill=["v"], lag=["v"])
    d = d.withColumn("vi", sequence.interpolated("v", backfill=True))
    got = d.orderBy("t").collect()
    s = pd.Series(vals, dtype=float).interpolate(method="linear", limit_direction="both")
    assert [r["_rn"] for r in got] == list(range(n))
    for r, e in zip(got, s):
        assert math.isclose(r["vi"], e, rel_tol=1e-12, abs_tol=1e-12)
    assert [r["_prev_v"] for r in got[1:]] == vals[:-1]
    assert got[0]["_prev_exists"] is False


def test_corr_metric_is_not_pearson(spark):
    rows = [("s", i, 1, float(v), float(v)) for i, v in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "series_id string, start long, step int, y double, yhat double")
    r = evaluate.corr_metric(df).collect()[0]
    assert math.isclose(r["corr"], math.sqrt(2), rel_tol=1e-12)
    assert math.isclose(r["pearson"], 1.0, rel_tol=1e-12)


def test_migration_rule_examples(spark):
    cases = [("edge", 0.2, False), ("edge", 0.21, True), ("cloud", 0.045, False), ("cloud", 0.04, True),
             ("fog", 0.9, False), (None, 0.9, False)]
    df = spark.createDataFrame([(t, q) for t, q, _ in cases], "t string, q double")
    got = [r[0] for r in df.select(decide.migrate_flag(F.col("t"), F.col("q"))).collect()]
    assert got == [e for _, _, e in cases]


def test_recommend_node_examples(spark):
    created = dt.datetime(2026, 3, 1)
    rows = [("r0", "predictor", "p", "FINISHED", created, created, {}, {"qos_0": 28.94, "qos_1": 3.0}),
            ("r1", "predictor", "p", "FINISHED", created, created, {}, {"qos_0": 1.0, "qos_1": 26.56, "qos_x": 99.0}),
            ("r2", "predictor", "p", "FINISHED", created, created, {}, {"val_loss": 1.0})]
    df = spark.createDataFrame(rows, "run_id string, experiment string, run_name string, status string, "
                                     "created timestamp, end_time timestamp, params map<string,string>, "
                                     "metrics map<string,double>")
    got = {r["run_id"]: (r["node_index"], r["recommend"]) for r in runs.recommend_node(df).collect()}
    assert got == {"r0": (0, True), "r1": (1, True)}


def test_scale_standard_inverse_restores_input(spark):
    df = load(spark, 50, f=lambda i: float(i * i % 17))
    params = windows.standard_params(df)
    z = windows.apply_standard(df, params)
    back = windows.apply_standard(z, params, inverse=True).orderBy("date").collect()
    orig = df.orderBy("date").collect()
    for a, b in zip(back, orig):
        assert math.isclose(a["ot"], b["ot"], rel_tol=1e-9, abs_tol=1e-9)


def test_linear_fit_recovers_planted_map(spark):
    rng = np.random.default_rng(1)
    w = rng.normal(size=(2, 4))
    b = np.array([0.5, -1.0])
    rows = []
    for k in range(200):
        x = rng.normal(size=4)
        rows.append(("s", x.tolist(), (w @ x + b).tolist()))
    df = spark.createDataFrame(rows, "series_id string, x array<double>, y array<double>")
    p = forecast.fit_linear(df, "x", "y", 4, 2).collect()[0]
    assert np.allclose(np.array(p["W"]), w, atol=1e-8)
    assert np.allclose(np.array(p["b"]), b, atol=1e-8)


def test_linear_forecast_beats_naive_on_planted_signal(spark):
    df = load(spark, 600, f=lambda i: 10 * math.sin(2 * math.pi * i / 24) + 0.01 * i)
    lin = forecast.forecast_linear(df).select(F.avg((F.col("yhat") - F.col("y")) ** 2)).first()[0]
    nai = forecast.forecast_naive(df).select(F.avg((F.col("yhat") - F.col("y")) ** 2)).first()[0]
    assert lin < nai / 10


def test_naive_forecast_steps_are_stamped_with_their_own_step(spark):
    series_df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 0, 0), "c", 0.3)], "timestamp timestamp, cluster string, "
        "pipelines_status_realtime_pipeline_latency double")
    out = prepare.naive_forecast(series_df, horizon=10, output_len=3, with_step=True).orderBy("step").collect()
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    assert [(r["step"], r["timestamp"]) for r in out] == [(s, base + 30 * s) for s in (8, 9, 10)]


def _land(spark, df, folder, parts):
    """Writes rows as separate files, oldest first (made up for the test)."""
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part{i:03d}")
        df.filter(p).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i, 1_000_000 + i))


def test_stream_ingest_once_across_restart(spark):
    work = tempfile.mkdtemp(prefix="qosmos-ingest-")
    rows = [node_row(i, float(i)) for i in range(12)]
    rows.append(dict(node_row(3, 99.0), source_file="late"))  # a late copy of a key
    rows.append(dict(node_row(4, 1.0), cluster=None))
    rows.append(dict(node_row(4, 2.0), cluster=None))  # NULL cluster keys are equal
    df = telemetry(spark, rows)
    landing = os.path.join(work, "landing")
    _land(spark, df, landing, [F.col("node_cpu_usage") < 6, F.col("node_cpu_usage") >= 6])
    args = (spark, landing, os.path.join(work, "archive"), os.path.join(work, "ckpt"), df.schema)
    sj.stream_ingest(*args, files_per_batch=1).awaitTermination()
    sj.stream_ingest(*args, files_per_batch=1).awaitTermination()  # restart: nothing new
    out = spark.read.parquet(os.path.join(work, "archive"))
    assert out.count() == 13
    assert out.select("timestamp", "cluster", "pipeline_id").distinct().count() == 13


def test_stream_tumbling_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="qosmos-tumble-")
    rows = []
    for i in range(40):
        r = node_row(i, 1.0)
        r.update(pipeline_id="p", pipelines_status_realtime_pipeline_latency=0.01 * (i % 7),
                 cluster=None if i == 5 else "c1")
        rows.append(r)
    df = telemetry(spark, rows)
    landing = os.path.join(work, "landing")
    _land(spark, df, landing, [F.col("timestamp") < T0 + dt.timedelta(minutes=10),
                               F.col("timestamp") >= T0 + dt.timedelta(minutes=10)])
    run = lambda: sj.stream_qos_tumbling(spark, landing, work, df.schema, 1, delay="4 minutes").awaitTermination()
    read = lambda: sorted(tuple(r) for r in sj.read_batches(spark, os.path.join(work, "out")).select("window_start", "cluster", "avg", "max", "n").collect())
    run()
    early = read()
    sj.end_input(spark, landing, df.schema)
    run()  # goes on from its checkpoint
    got = read()
    assert 0 < len(early) < len(got) and set(early) <= set(got)  # final windows are never written again
    b = df.select("timestamp", F.coalesce("cluster", F.lit("no_cluster")).alias("cluster"),
                  "pipelines_status_realtime_pipeline_latency")
    exp = sorted(tuple(r) for r in b.groupBy(F.window("timestamp", "5 minutes")["start"].alias("w"), "cluster").agg(
        F.avg("pipelines_status_realtime_pipeline_latency"), F.max("pipelines_status_realtime_pipeline_latency"),
        F.count(F.lit(1))).collect())
    assert len(got) == len(exp)
    for a, e in zip(got, exp):
        assert a[:2] == e[:2] and math.isclose(a[2], e[2]) and a[3:] == e[3:]


@pytest.mark.parametrize("keep", ["last", "first"])
def test_dedup_keeps_one_row_per_key(spark, keep):
    rows = [node_row(0, 1.0), dict(node_row(0, 2.0), source_file="zz"), dict(node_row(0, float("nan"))),
            dict(node_row(0, 5.0), cluster=None), dict(node_row(0, 6.0), cluster=None)]
    out = clean.dedup_ordered(telemetry(spark, rows), keep=keep).collect()
    got = {r["cluster"]: r["node_cpu_usage"] for r in out}
    if keep == "last":
        assert got == {"c1": 2.0, None: 6.0}
    else:
        assert math.isnan(got["c1"]) and got[None] == 5.0


def test_placement_walk_moves_once_per_window_and_follows_the_plan():
    w = [dt.datetime(2026, 3, 2, 0, 5 * i) for i in range(5)]
    plan = {"e1": "c1", "c1": "e2", "e2": "e1"}
    types = {"e1": "edge", "c1": "cloud", "e2": "edge"}
    rows = [
        (w[0], "e1", 0.30), (w[0], "c1", 0.01),   # edge too slow: move to c1 from the next window
        (w[1], "c1", 0.10), (w[1], "e1", 0.90),   # c1 fine; e1 no longer judged
        (w[2], "e2", 0.50),                        # current site c1 has no rows: stay
        (w[3], "c1", 0.02),                        # cloud too fast: move to e2
        (w[4], "e2", 0.20),                        # edge at the limit: stay
    ]
    moves, site = sj.placement_walk(rows, "e1", plan, types)
    assert [(m[0], m[1], m[2]) for m in moves] == [(w[0], "e1", "c1"), (w[3], "c1", "e2")]
    assert site == "e2"


def test_params_roundtrip_and_missing_key_fails(spark):
    from qosmos.sources import sinks

    work = tempfile.mkdtemp(prefix="qosmos-params-")
    params = spark.createDataFrame([("a", 0.0, 2.0), ("b", 1.0, 1.0)], "cluster string, lo double, hi double")
    sinks.save_params(params, os.path.join(work, "p"))
    keys = spark.createDataFrame([("a",), ("b",), ("a",)], "cluster string")
    back = sinks.load_params(spark, os.path.join(work, "p"), keys, "cluster").orderBy("cluster").collect()
    assert [(r["cluster"], r["lo"], r["hi"]) for r in back] == [("a", 0.0, 2.0), ("b", 1.0, 1.0)]
    missing = spark.createDataFrame([("a",), ("zz",)], "cluster string")
    with pytest.raises(Exception, match="no stored parameters"):
        sinks.load_params(spark, os.path.join(work, "p"), missing, "cluster").collect()


def test_union_sorted_fills_missing_columns(spark):
    from qosmos.sources import sinks

    a = spark.createDataFrame([(2, "x")], "timestamp int, a string")
    b = spark.createDataFrame([(1, 5.0)], "timestamp int, b double")
    out = sinks.union_sorted([a, b]).collect()
    assert [(r["timestamp"], r["a"], r["b"]) for r in out] == [(1, None, 5.0), (2, "x", None)]


def test_archive_grows_by_batches_that_advance_it(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="qosmos-archive-"), "a")
    with pytest.raises(archive.ArchiveRefused):
        archive.archive_append(spark, path, telemetry(spark, [node_row(0, 1.0)]).limit(0))
    first = telemetry(spark, [node_row(i, 1.0) for i in range(5)] + [dict(node_row(4, 8.0), source_file="z")])
    assert archive.archive_append(spark, path, first).count() == 5  # repeated keys of the first batch, too
    for refused in (dict(node_row(4, 9.0), source_file="new"), dict(node_row(1, 9.0))):
        with pytest.raises(archive.ArchiveRefused):
            archive.archive_append(spark, path, telemetry(spark, [refused]))
    newer = telemetry(spark, [dict(node_row(4, 9.0), source_file="a"), dict(node_row(5, 2.0), source_file="a")])
    with pytest.raises(archive.ArchiveRefused):
        archive.archive_append(spark, path, newer.drop("source_file"))
    before = set(glob.glob(path + "/**/*.parquet", recursive=True))
    got = archive.archive_append(spark, path, newer)
    assert [r["node_cpu_usage"] for r in got.orderBy("timestamp").collect()] == [1.0, 1.0, 1.0, 1.0, 1.0, 2.0]  # archived row wins
    assert got.schema == first.schema
    assert before < set(glob.glob(path + "/**/*.parquet", recursive=True)) and archive.batch_numbers(spark, path) == [1, 2]


def test_upload_and_analysed_marks_update_only_their_run(spark):
    created = dt.datetime(2026, 3, 1)
    rows = [("r1", "video-analytics", "edge-team", "FINISHED", created, created, {"app_name": "v"}, {"x": 1.0}),
            ("r2", "video-analytics", "edge-team", "FINISHED", created, created, {"app_name": "w"}, {})]
    df = spark.createDataFrame(rows, "run_id string, experiment string, run_name string, status string, "
                                     "created timestamp, end_time timestamp, params map<string,string>, "
                                     "metrics map<string,double>")
    upload = spark.createDataFrame([("r1", 0, "c-a", 0.1, 0.3), ("r1", 1, "c-b", 0.2, 0.4)],
                                   "run_id string, idx int, cluster string, avg_qos double, max_qos double")
    logged = runs.log_upload(df, upload)
    r1 = [r for r in logged.collect() if r["run_id"] == "r1"][0]
    assert r1["params"] == {"app_name": "v", "cluster_0": "c-a", "cluster_1": "c-b", "last_stage_completed": "qos-upload"}
    assert r1["metrics"] == {"x": 1.0, "avg_qos_0": 0.1, "avg_qos_1": 0.2, "max_qos_0": 0.3, "max_qos_1": 0.4}
    pend = runs.runs_pending(logged).collect()
    assert [r["run_id"] for r in pend] in (["r1"], ["r2"], [])
    marked = runs.mark_analysed(logged, spark.createDataFrame([("r1",)], "run_id string"))
    got = {r["run_id"]: r["params"] for r in marked.collect()}
    assert got["r1"]["analysed"] == "True" and "analysed" not in got["r2"]
    assert runs.runs_pending(marked.filter("run_id = 'r1'")).count() == 0


def test_stream_placement_admits_late_rows_and_writes_each_move_once(spark):
    work = tempfile.mkdtemp(prefix="qosmos-place-")
    # Made-up sites and services for the test.
    sites = spark.createDataFrame(
        [("e1", "E1", "Worker cluster a", "edge", 0), ("c1", "C1", "Worker cluster b", "cloud", 1),
         ("m1", "M1", "Management cluster", "cloud", 2)],
        "site_id string, display_name string, description string, site_type string, position int")
    services = spark.createDataFrame(
        [("s1", "video-analytics - E1", "e1", "video-analytics", dt.datetime(2026, 1, 1)),
         ("s2", "video-analytics - C1", "c1", "video-analytics", dt.datetime(2026, 1, 2))],
        "service_id string, name string, site_id string, app string, deployed_at timestamp")
    rows = []
    for i in range(30):
        for cl, lat in (("e1", 0.3), ("c1", 0.04 if i >= 20 else 0.1)):
            r = node_row(i, 1.0, cl)
            r.update(pipeline_id="p", pipelines_status_realtime_pipeline_latency=lat)
            rows.append(r)
    df = telemetry(spark, rows)
    landing = os.path.join(work, "landing")
    _land(spark, df, landing, [F.col("timestamp") < T0 + dt.timedelta(minutes=7),
                               F.col("timestamp") >= T0 + dt.timedelta(minutes=7)])

    def run():
        sj.stream_placement(spark, landing, work, df.schema, sites, services, files_per_batch=1).awaitTermination()
        return sorted(tuple(r)[:3] for r in sj.read_moves(spark, work).collect())

    # e1 is too slow in its first window; c1 turns too fast in the first window whose
    # mean drops below 0.045 (the 01:05 window still averages 0.076); no window follows.
    expected = [(dt.datetime(2026, 3, 2, 0, 55), "e1", "c1"), (dt.datetime(2026, 3, 2, 1, 10), "c1", "e1")]
    assert run() == expected
    assert run() == expected  # a run without new files
    # Rows that arrive long after the end lift the last window of c1, so it no longer moves.
    late = []
    for k in range(40):
        r = node_row(26, 1.0, "c1")
        r.update(pipeline_id="p", pipelines_status_realtime_pipeline_latency=0.2)
        late.append(r)
    telemetry(spark, late).write.mode("append").parquet(os.path.join(landing, "late"))
    assert run() == expected[:1]


def test_ingest_batch_rerun_adds_nothing(spark):
    work = tempfile.mkdtemp(prefix="qosmos-rerun-")
    batch = telemetry(spark, [node_row(i, float(i)) for i in range(4)] + [node_row(1, 5.0)])
    archive = os.path.join(work, "archive")
    sj.ingest_batch(batch, archive, spark)
    sj.ingest_batch(batch, archive, spark)  # the same micro-batch again after a failure
    assert spark.read.parquet(archive).count() == 4


def test_model_resolve_modes(spark):
    t = dt.datetime(2026, 3, 1)
    v = spark.createDataFrame(
        [("m", 1, "Production", t, "r1", "s1"), ("m", 2, "Production", t, "r2", "s2"), ("m", 3, "None", t, "r3", "s3"),
         ("n", 1, "Staging", t, "r4", "s4")],
        "model_name string, version long, stage string, created timestamp, run_id string, source string")
    def pick(mode):
        return {r["model_name"]: r["version"] for r in runs.model_resolve(v, mode).collect()}

    assert pick("latest") == {"m": 3, "n": 1}
    assert pick("production") == {"m": 2}
    assert pick(1) == {"m": 1, "n": 1}
    assert pick("5") == {}


def test_runs_search_status_and_age(spark):
    now = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(f"r{i}", "video-analytics", "x", st, now - dt.timedelta(seconds=age), end, {}, {})
            for i, (st, age, end) in enumerate([
                ("FINISHED", 10, now), ("RUNNING", 20, None), ("FINISHED", 1000, now - dt.timedelta(seconds=5)),
                ("FAILED", 30, now - dt.timedelta(seconds=1))])]
    df = spark.createDataFrame(rows, "run_id string, experiment string, run_name string, status string, "
                                     "created timestamp, end_time timestamp, params map<string,string>, "
                                     "metrics map<string,double>")
    got = [(r["run_id"], r["rank"]) for r in runs.runs_search(df, now, statuses=["FINISHED", "RUNNING"], age_s=300)
           .orderBy("rank").collect()]
    assert got == [("r0", 1), ("r1", 2)]
    got = [r["run_id"] for r in runs.runs_search(df, now, max_results=2).orderBy("rank").collect()]
    assert got == ["r0", "r3"]


def test_constant_groups_have_no_relative_error_or_correlation(spark):
    from qosmos.operators import evaluate

    rows = spark.createDataFrame([("a", 0, k, 0.1, 0.1 * k) for k in range(3)], "series_id string, step int, start long, y double, yhat double")
    pairs = rows.select("series_id", F.col("yhat").alias("p"), F.col("y").alias("t"))
    assert evaluate.error_metrics(pairs, ["series_id"]).first()["rse"] is None
    assert evaluate.r2_residuals(pairs, ["series_id"]).first()["r2"] is None
    got = evaluate.corr_metric(rows).first()
    assert (got["corr"], got["pearson"]) == (None, None)


def test_unknown_frequencies_are_errors():
    from qosmos.functions import scalar

    for bad in ("month", "days", "x", ""):
        with pytest.raises(ValueError):
            scalar.calendar_fields(F.col("t"), bad)
        with pytest.raises(ValueError):
            scalar.calendar_scaled(F.col("t"), bad)


def test_constant_channel_has_no_deviation(spark):
    from qosmos.operators import windows

    rows = spark.createDataFrame([("s", T0 + dt.timedelta(hours=k), 7.7) for k in range(50)], "series_id string, date timestamp, ot double")
    assert windows.standard_params(rows, ["ot"]).first()["sd"] == 0.0
