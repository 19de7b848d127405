"""Looking back at forecasts, incidents and migrations, as-of joins and replaced outputs, on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qosmos.operators import review
from qosmos.operators import runs as rn
from qosmos.operators import sequence as seq
from qosmos.operators.forecast import forecast_all_channels
from qosmos.schema import LATENCY, LOAD_CHANNELS
from qosmos.sources.export import declared_rows
from qosmos.sources.versions import current_folder, numbered_folders, replace_output

T0 = 1_772_409_600  # 2026-03-02 00:00 UTC


def telemetry(spark, rows):
    """Rows of (seconds after midnight, cluster, latency)."""
    d = spark.createDataFrame(rows, f"s double, cluster string, {LATENCY} double")
    return d.withColumn("timestamp", F.timestamp_seconds(F.lit(float(T0)) + F.col("s"))).drop("s")


@pytest.mark.parametrize("strict", [False, True])
def test_latest_before_matches_a_plain_search(spark, strict):
    rng = random.Random(3)
    asks = [(rng.choice(["a", "b", None]), rng.randrange(200), k) for k in range(150)]
    facts = [(rng.choice(["a", None, "c"]), rng.randrange(200), rng.randrange(9)) for _ in range(80)]
    found = seq.latest_before(spark.createDataFrame(asks, "key string, at int, ask int"), spark.createDataFrame(facts, "key string, at int, value int"),
                              ["key"], "at", F.floor(F.col("at") / 16), strict)
    for r in found.collect():
        before = [(t, v) for key, t, v in facts if key == r["key"] and (t < r["at"] if strict else t <= r["at"])]
        assert (r["latest"]["value"] if r["latest"] else None) == (max(before)[1] if before else None)
    assert found.count() == len(asks)


def test_intervals_meet_observations_inside_and_at_their_ends(spark):
    rng = random.Random(1)
    seen = [(float(rng.randrange(40_000)), rng.choice("ab"), rng.choice([rng.random(), None, float("nan")])) for _ in range(600)]
    spans = [(k, rng.choice("abc"), T0 + a, T0 + a + rng.choice([0, 50, 3_599, 20_000])) for k, a in enumerate(rng.randrange(30_000) for _ in range(40))]
    found = review.interval_latency(spark.createDataFrame(spans, "k int, cluster string, from_ts long, to_ts long"), telemetry(spark, seen)).collect()
    assert len(found) == len(spans)
    for r in found:
        own = [v for s, c, v in seen if c == r["cluster"] and r["from_ts"] <= T0 + s <= r["to_ts"] and v is not None and v == v]
        assert r["observed_qos"] == (pytest.approx(np.mean(own)) if own else None)


def test_incidents_end_at_good_and_at_empty_windows(spark):
    rows = [(10.0, "a", 0.2), (310.0, "a", 0.3), (310.0, "a", 0.3), (590.0, "a", 0.1), (610.0, "a", 0.05), (901.0, "a", 0.4), (1600.0, "a", 0.5),
            (10.0, None, 9.0), (20.0, "b", None), (30.0, "b", float("nan")), (40.0, "c", 0.1)]
    found = sorted((r["cluster"], int(r["start_ts"].timestamp()) - T0, int(r["end_ts"].timestamp()) - T0, r["windows"], r["rows"], r["peak_latency"])
                   for r in review.latency_incidents(telemetry(spark, rows)).collect())
    assert found == [("a", 0, 600, 2, 4, 0.3), ("a", 900, 1200, 1, 1, 0.4), ("a", 1500, 1800, 1, 1, 0.5), ("no_cluster", 0, 300, 1, 1, 9.0)]
    assert review.latency_incidents(telemetry(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize(("third", "least"), [(None, 1), ("edge", 40)])  # the app stays for good on a site without a type
def test_replay_equals_a_walk_through_time(spark, third, least):
    rng = random.Random(8)
    kinds = ["edge", "cloud", third, "edge", "fog", "cloud"]
    sites = [(f"s{k}", f"site {k}", "Worker cluster" if k != 4 else "worker", kind, 10 * k) for k, kind in enumerate(kinds)]
    rows = [(w * 300.0 + rng.randrange(300), f"s{rng.randrange(6)}", rng.choice([0.01, 0.1, 0.25, 0.3])) for w in range(400) for _ in range(4)]
    found = {r["start_site"]: r for r in review.migration_replay(telemetry(spark, rows), spark.createDataFrame(
        sites, "site_id string, display_name string, description string, site_type string, position int")).collect()}
    workers = [s[0] for s in sites if s[2].startswith("Worker")]
    assert set(found) == set(workers)
    by_window = {}
    for s, c, v in rows:
        by_window.setdefault((int(s // 300), c), []).append(v)
    for start in workers:
        site, moves, met = start, 0, []
        for w in range(400):
            if (w, site) in by_window:
                qos = np.mean(by_window[w, site])
                met.append(qos)
                kind = kinds[int(site[1])]
                if kind == "edge" and qos > 0.2 or kind == "cloud" and qos < 0.045:
                    site, moves = workers[(workers.index(site) + 1) % len(workers)], moves + 1
        r = found[start]
        assert (r["moves"], r["end_site"], r["windows"]) == (moves, site, len(met))
        assert r["qos"] == pytest.approx(np.mean(met))
        stayed = [np.mean(v) for (_, c), v in by_window.items() if c == start]
        assert (r["stay_windows"], r["stay_qos"]) == (len(stayed), pytest.approx(np.mean(stayed)))
    assert max(r["moves"] for r in found.values()) >= least


def test_columns_are_read_by_name_in_any_order(spark):
    day = "2026-03-02 08:00:00"
    files = {
        "a.csv": ["timestamp;cluster;node_cpu_usage", f"{day};x;1.5", f"{day};x", ""],
        "b.csv": ["other;node_cpu_usage;cluster;timestamp;node_cpu_usage\r", f"7;1.5;x;{day};9\r"],
        "c.csv": ["timestamp; cluster;node_cpu_usage", f"{day};x;1.5"],
        "d.csv.tmp": ["timestamp;cluster", f"{day};x"],
    }
    lines = [(path, k, line) for path, own in files.items() for k, line in enumerate(own, 1)] + [("e.csv", 2, f"{day};x;1")]
    found = declared_rows(spark.createDataFrame(lines, "file_path string, line_no long, line string")).collect()
    assert sorted((r["file_path"], r["line_no"], r["cluster"], r["node_cpu_usage"], r["node_mem_usage"]) for r in found) == [("a.csv", 2, "x", 1.5, None), ("b.csv", 2, "x", 1.5, None)]


def test_logged_metrics_keep_the_latest_value(spark):
    at = lambda h: dt.datetime(2026, 3, 2, h)
    runs = spark.createDataFrame(
        [("r1", rn.VIDEO_EXPERIMENT, "edge-team", at(1), at(2), {"a": "b"}, {"old": 1.0}), ("r2", rn.VIDEO_EXPERIMENT, "edge-team", at(3), None, {}, {}),
         ("r3", rn.VIDEO_EXPERIMENT, "other", at(3), at(3), {}, {})],
        "run_id string, experiment string, run_name string, created timestamp, end_time timestamp, params map<string,string>, metrics map<string,double>")
    rows = [("f1", at(4), 30, None, 0.1), ("f1", at(4), 30, None, 0.3), ("f1", at(4), 60, None, float("nan")), ("f1", at(4), 90, None, 0.5), ("f2", at(5), 30, None, 0.7), ("f0", at(1), 30, None, 0.9)]
    forecasts = spark.createDataFrame(rows, f"source_file string, written_at timestamp, timestamp long, cluster string, {LATENCY} double")
    logged = rn.forecast_run_log(forecasts, runs)
    assert sorted((r["source_file"], r["step"], r["run_id"], round(r["value"], 6)) for r in logged.collect()) == [("f1", 1, "r1", 0.2), ("f1", 3, "r1", 0.5), ("f2", 1, "r1", 0.7)]
    stored = {r["run_id"]: r for r in rn.log_metrics(runs, logged).collect()}
    assert stored["r1"]["metrics"] == {"old": 1.0, "prediction_no_cluster_step1": 0.7, "prediction_no_cluster_step3": 0.5}
    assert stored["r1"]["params"] == {"a": "b"} and stored["r2"]["metrics"] == {}


def test_newest_complete_version_is_current(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        current_folder(spark, path)
    first = replace_output(spark.range(3), path)
    second = replace_output(spark.createDataFrame([("a", 1), ("b", 2)], "cluster string, n int"), path, key="cluster", fmt="csv")
    assert current_folder(spark, path) == second != first and spark.read.parquet(first).count() == 3
    (tmp_path / "out" / "version=3").mkdir()  # a job that has not finished
    assert current_folder(spark, path) == second
    assert numbered_folders(spark, path, "version", complete=False) == [1, 2, 3]
    assert replace_output(spark.range(1), path).endswith("version=4")


def test_one_map_serves_all_channels(spark):
    """Every channel follows the same recurrence, so the shared map forecasts each of them exactly."""
    rows = []
    for c in range(len(LOAD_CHANNELS)):
        x = [1.0 + c, 2.0]
        while len(x) < 240:
            x.append(1.8 * x[-1] - x[-2])
        rows.append([(c + 1) * v for v in x])
    rows = [("s", dt.datetime(2026, 1, 1) + dt.timedelta(hours=k), *v) for k, v in enumerate(zip(*rows, strict=True))]
    rows += [("short", dt.datetime(2026, 1, 1), *[1.0] * 7), ("empty", dt.datetime(2026, 1, 1), *[None] * 7)]
    d = spark.createDataFrame(rows, "series_id string, date timestamp, " + ", ".join(f"{c} double" for c in LOAD_CHANNELS))
    for mode, channels in (("M", set(LOAD_CHANNELS)), ("MS", {"ot"})):
        found = forecast_all_channels(d, mode=mode).collect()
        assert {r["channel"] for r in found} == channels
        assert all(r["yhat"] == pytest.approx(r["y"], abs=1e-5) for r in found)
