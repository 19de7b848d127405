"""Jobs without reference SQL, checked by exact round trips and brute-force versions."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from qosmos.operators import evaluate, forecast, metrics, windows
from qosmos.schema import EXPORT_COLUMNS
from qosmos.sources import export


def test_export_written_as_csv_parses_back_exactly(spark):
    # Made-up export rows for the test: a node row, a pipeline row, and one with NULLs.
    t = dt.datetime(2026, 3, 2, 10, 0, 30)
    rows = [
        {"timestamp": t, "cluster": "c1", "node_cpu_usage": 1.25, "node_mem_usage": 12345678901.0,
         "pipelines_server_cpu_usage": 0.5, "pipelines_server_mem_usage": 3.0e8},
        {"timestamp": t, "cluster": "c1", "pipeline_id": "p-1", "pipelines_status_avg_fps": 24.5,
         "pipelines_status_realtime_pipeline_latency": 0.0123, "pipelines_status_start_time": t},
        {"timestamp": t + dt.timedelta(seconds=30), "cluster": "c2"},
    ]
    types = {c: ("timestamp" if c in ("timestamp", "pipelines_status_start_time")
                 else "string" if c in ("cluster", "pipeline_id") else "double") for c in EXPORT_COLUMNS}
    schema = ", ".join(f"{c} {types[c]}" for c in EXPORT_COLUMNS)
    df = spark.createDataFrame([tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows], schema)
    out = os.path.join(tempfile.mkdtemp(prefix="qosmos-export-"), "export")
    metrics.write_export(df.coalesce(1), out)
    lines = export.read_export_lines(spark, out).filter(F.col("file_path").endswith(".csv"))
    heads = export.header_validation(lines).collect()
    assert [h["status"] for h in heads] == ["full"]
    back = export.csv_scan(lines).select(*EXPORT_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_fit_per_series_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(5)
    n = 120
    x = np.cumsum(rng.normal(size=n)) + 10 * np.sin(np.arange(n) / 4)
    rows = [("s", dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), *[0.0] * 6, float(v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "series_id string, date timestamp, hufl double, hull double, mufl double, "
                                     "mull double, lufl double, lull double, ot double")
    got = forecast.fit_per_series(df).collect()[0]
    tr = int(math.floor(0.7 * n))
    starts = [i for i in range(n - 12) if i + 13 <= tr]
    xs = np.array([np.append(x[i:i + 10], 1.0) for i in starts])
    ys = np.array([x[i + 10:i + 13] for i in starts])
    sol = np.linalg.lstsq(xs, ys, rcond=None)[0]
    assert np.allclose(np.array(got["weights"]), sol[:10].T.ravel(), atol=1e-6)
    assert np.allclose(np.array(got["bias"]), sol[10], atol=1e-6)
    pred = xs @ sol
    assert math.isclose(got["train_loss"], float(np.mean((pred - ys) ** 2)), rel_tol=1e-6)


def test_one_hot_vocabulary_from_fit_rows_only(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), (None, 1)], "cat string, fit int")
    out = windows.one_hot(df, ["cat"], fit=F.col("fit") == 1)
    assert out.columns[:2] == ["cat_a", "cat_b"]
    got = {r["cat"]: (r["cat_a"], r["cat_b"]) for r in out.collect()}
    assert got == {"a": (1, 0), "b": (0, 1), "c": (0, 0), None: (0, 0)}


def test_compare_models_ties_go_to_the_earlier_model(spark):
    def rows(err):
        return spark.createDataFrame([("s", 0, 1, 1.0, 1.0 + err), ("t", 0, 1, 1.0, 1.0 + 2 * err)],
                                     "series_id string, start long, step int, y double, yhat double")
    out = evaluate.compare_models({"naive": rows(0.5), "linear": rows(0.5), "ets": rows(0.1)}).collect()
    best = {(r["series_id"], r["model"]) for r in out if r["best"]}
    assert best == {("s", "ets"), ("t", "ets")}
    out = evaluate.compare_models({"naive": rows(0.5), "linear": rows(0.5)}).collect()
    assert {(r["series_id"], r["model"]) for r in out if r["best"]} == {("s", "naive"), ("t", "naive")}


def _tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")


def test_lstm_windows_match_pandas(spark):
    from qosmos.operators import prepare

    tel = spark.read.parquet(_tables("telemetry"))
    got_w, params = prepare.lstm_training_set(tel)
    got = {(r["cluster"], r["window"]): r for r in got_w.collect()}
    ts = prepare.training_set(tel).toPandas()
    ts["bucket"] = ts["timestamp"].dt.floor("15s")
    cols = [*prepare.LSTM_INPUTS, "QoS"]
    b = ts.groupby(["cluster", "bucket"])[cols].mean().reset_index().sort_values(["cluster", "bucket"])
    n_windows = 0
    for cl, g in b.groupby("cluster"):
        g = g.reset_index(drop=True)
        lo, hi = g[cols].min(), g[cols].max()
        s = g[cols].copy()
        for c in cols:
            s[c] = 0.0 if hi[c] == lo[c] else (g[c] - lo[c]) / (hi[c] - lo[c])
        n = len(g)
        for w in range(max(n - 10, 0)):
            r = got[(cl, w)]
            n_windows += 1
            assert r["target_ts"] == g["bucket"][w + 10].to_pydatetime()
            assert math.isclose(r["y"], s["QoS"][w + 10], rel_tol=1e-9, abs_tol=1e-12)
            for c in prepare.LSTM_INPUTS:
                assert np.allclose(r[f"x_{c}"], s[c][w:w + 10].to_numpy(), rtol=1e-9, atol=1e-12)
            assert r["split"] == ("train" if w < math.floor(0.8 * (n - 10)) else "validation")
    assert n_windows == len(got)


def test_seq2seq_training_set_matches_pandas(spark):
    load = spark.read.parquet(_tables("load_series"))
    out, _ = windows.seq2seq_training_set(load)
    got = {(r["series_id"], r["split"], r["start"]): r for r in out.collect()}
    pdf = load.toPandas().sort_values(["series_id", "date"])
    chans = ["hufl", "hull", "mufl", "mull", "lufl", "lull", "ot"]
    count = 0
    for sid, g in pdf.groupby("series_id"):
        g = g.reset_index(drop=True)
        n = len(g)
        tr, te = math.floor(0.7 * n), math.floor(0.2 * n)
        z = g[chans].copy()
        for c in chans:
            m, sd = g[c][:tr].mean(), g[c][:tr].std(ddof=0)
            z[c] = g[c] - m if sd == 0 else (g[c] - m) / sd
        d = g["date"].dt
        marks = np.column_stack([d.hour / 23 - 0.5, d.dayofweek / 6 - 0.5, (d.day - 1) / 30 - 0.5,
                                 (d.dayofyear - 1) / 365 - 0.5])
        for split, (a, b) in {"train": (0, tr), "validation": (tr - 10, n - te), "test": (n - te - 10, n)}.items():
            for i in range(a, b - 13 + 1):
                if z[chans][i:i + 13].isna().any().any():
                    continue
                r = got[(sid, split, i)]
                count += 1
                assert np.allclose(r["x"], z[chans][i:i + 10].to_numpy(), rtol=1e-9, atol=1e-12)
                assert np.allclose(r["y"], z[chans][i + 4:i + 13].to_numpy(), rtol=1e-9, atol=1e-12)
                assert np.allclose(r["x_mark"], marks[i:i + 10], atol=1e-12)
    assert count == len(got)


def test_metric_pivot_matches_pandas(spark):
    samples = spark.read.parquet(_tables("metric_samples"))
    aligned = metrics.query_status_metrics(samples)
    names = list(metrics.STATUS_EXPORT)
    got = metrics.metric_pivot(aligned, names, ("ts", "cluster", "pipeline_id")).toPandas()
    a = aligned.toPandas()
    exp = a.pivot_table(index=["ts", "cluster", "pipeline_id"], columns="name", values="value", aggfunc="mean")
    got = got.set_index(["ts", "cluster", "pipeline_id"]).sort_index()
    exp = exp.reindex(columns=names).sort_index()
    assert len(got) == len(exp)
    assert np.allclose(got[names].to_numpy(dtype=float), exp[names].to_numpy(dtype=float), equal_nan=True)


def test_batch_scoring_rows_counts_and_missing_state(spark):
    import pytest

    from qosmos.operators import prepare

    tel = spark.read.parquet(_tables("telemetry"))
    wins, params = prepare.lstm_training_set(tel)
    models = prepare.fit_window_models(wins)
    scored = prepare.batch_scoring(tel, params, models)
    keys = {(r["cluster"], r["window"]) for r in wins.select("cluster", "window").collect()}
    rows = scored.collect()
    assert {(r["cluster"], r["window"]) for r in rows} == keys
    counts = {}
    for c, _ in keys:
        counts[c] = counts.get(c, 0) + 1
    assert all(r["predictions"] == counts[r["cluster"]] for r in rows)
    # A callable model: predicts the scaled latency of the window's last step.
    by_callable = prepare.batch_scoring(tel, params, lambda cluster, x: x[:, 49]).collect()
    assert {(r["cluster"], r["window"]) for r in by_callable} == keys
    one = sorted(keys)[0][0]
    with pytest.raises(Exception, match="no stored scaler parameters"):
        prepare.batch_scoring(tel, params.filter(F.col("cluster") != one), models).collect()
    with pytest.raises(Exception, match="no model"):
        prepare.batch_scoring(tel, params, models.filter(F.col("cluster") != one)).collect()


def test_export_folder_with_crlf_nested_and_temp_files(spark):
    # Made-up export files for the test, including a bad header and a half-written file.
    root = tempfile.mkdtemp(prefix="qosmos-raw-")
    os.makedirs(os.path.join(root, "day1", "late"))
    full = ";".join(EXPORT_COLUMNS)
    good = full + "\r\n" + "2026-03-02 10:00:00;c1;p1;25;;;;;0.05;;;;;;;\r\n" + "broken;line\r\n" + "\r\n"
    with open(os.path.join(root, "day1", "a.csv"), "w", newline="") as f:
        f.write(good)
    with open(os.path.join(root, "day1", "late", "b.csv"), "w", newline="") as f:
        f.write("timestamp,cluster\n2026-03-02 10:00:00,c1\n")
    with open(os.path.join(root, "day1", "c.csv.tmp"), "w", newline="") as f:
        f.write(full + "\n2026-03-02 10:00:00;c9;p1;25;;;;;0.05;;;;;;;\n")
    lines = export.read_export_lines(spark, root)
    heads = {os.path.basename(r["file_path"]): r["status"] for r in export.header_validation(lines).collect()}
    assert heads == {"a.csv": "full", "b.csv": "rejected"}
    rows = export.csv_scan(lines).collect()
    assert [(r["cluster"], r["pipeline_id"], r["pipelines_status_avg_fps"]) for r in rows] == [("c1", "p1", 25.0)]
    q = os.path.join(tempfile.mkdtemp(prefix="qosmos-quarantine-"), "q")
    export.quarantine_rejected(lines, export.header_validation(lines), q)
    assert {os.path.basename(r[0]) for r in spark.read.parquet(q).select("file_path").distinct().collect()} == {"b.csv"}


def test_publish_decisions_writes_table_and_report(spark):
    import json

    from qosmos.plans.telemetry import publish_decisions

    d = spark.createDataFrame([("c1", "Edge One", "edge", 0.3, True, "c2")],
                              "cluster string, display_name string, site_type string, qos double, "
                              "migrate boolean, destination_site_id string")
    out = os.path.join(tempfile.mkdtemp(prefix="qosmos-decide-"), "run")
    publish_decisions(d, out)
    assert spark.read.parquet(os.path.join(out, "decisions")).count() == 1
    line = json.loads(spark.read.text(os.path.join(out, "report")).first()[0])
    assert line == {"service": "video-analytics - Edge One", "qos": 0.3, "migrate": True, "destination": "c2"}


def test_normalize_window_inverse_restores_input(spark):
    rows = [("s", 0, [1.0, 2.0, 4.0, 8.0]), ("s", 1, [3.0, 3.0, 3.0, 3.0]), ("s", 2, [1.0, None, 2.0, 3.0])]
    w = spark.createDataFrame(rows, "series_id string, start long, x array<double>")
    for last in (False, True):
        norm = windows.normalize_window(w, subtract_last=last, weight=2.0, bias=0.5)
        assert norm.count() == 2
        back = {r["start"]: r["x"] for r in windows.denormalize_window(norm, weight=2.0, bias=0.5).collect()}
        assert np.allclose(back[0], [1.0, 2.0, 4.0, 8.0]) and np.allclose(back[1], [3.0] * 4)


def test_stream_forecast_state_survives_restart(spark):
    from qosmos.streaming import jobs as sj

    work = tempfile.mkdtemp(prefix="qosmos-sfc-")
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    schema = ", ".join(f"{c} {'timestamp' if c in ('timestamp', 'pipelines_status_start_time') else 'string' if c in ('cluster', 'pipeline_id') else 'double'}" for c in EXPORT_COLUMNS)
    def part(rows, name):
        df = spark.createDataFrame([tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows], schema)
        df.coalesce(1).write.parquet(os.path.join(work, "landing", name))
        return df
    lat = "pipelines_status_realtime_pipeline_latency"
    a = part([{"timestamp": t + dt.timedelta(seconds=30 * i), "cluster": "c1", lat: 0.1 * i} for i in range(5)], "p0")
    sj.stream_forecast(spark, os.path.join(work, "landing"), work, a.schema, 1).awaitTermination()
    first = {r["timestamp"]: r[lat] for r in sj.latest_forecast(spark, work).collect()}
    assert len(first) == 10 and set(first.values()) == {0.4}
    part([{"timestamp": t + dt.timedelta(seconds=150), "cluster": "c1", lat: 0.9},
          {"timestamp": t + dt.timedelta(seconds=150), "cluster": "c1", lat: 0.7}], "p1")
    sj.stream_forecast(spark, os.path.join(work, "landing"), work, a.schema, 1).awaitTermination()
    second = sj.latest_forecast(spark, work).collect()
    base = int(dt.datetime(2026, 3, 2, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert sorted((r["timestamp"], round(r[lat], 9)) for r in second) == [(base + 30 * s, 0.8) for s in range(1, 11)]
