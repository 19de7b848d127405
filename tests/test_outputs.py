"""What jobs leave in their output folders, read back."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qosmos.plans import exports, load, pipelines, telemetry, tracking
from tests.conftest import data_dir


@pytest.fixture
def out():
    return os.path.join(tempfile.mkdtemp(prefix="qosmos-out-"), "run")


def rows(df):
    return sorted(map(str, df.collect()))


def test_gate_keeps_the_rows_of_clusters_that_pass(spark, out):
    report = telemetry.gate_nulls(spark, data_dir(), out)
    passed = {r["cluster"] for r in report.filter("kept").collect()}
    all_rows = spark.read.parquet(f"{data_dir()}/telemetry.parquet")
    assert rows(spark.read.parquet(f"{out}/rows")) == rows(all_rows.filter(F.col("cluster").isin(passed)))


def test_stored_ranges_give_the_scaled_channels(spark, out):
    scaled = load.scale_minmax(spark, data_dir(), out)
    p = spark.read.parquet(out).filter("channel = 'ot'")
    raw = spark.read.parquet(f"{data_dir()}/load_series.parquet").select("series_id", "date", F.col("ot").alias("raw"))
    both = scaled.join(raw, ["series_id", "date"]).join(p, "series_id")
    assert both.filter("abs(ot * (hi - lo) + lo - raw) > 1e-6").count() == 0 < both.count()


def test_rejected_files_are_quarantined(spark, out):
    checked = exports.header_validation(spark, data_dir(), out)
    rejected = {r["file_path"] for r in checked.filter("status = 'rejected'").collect()}
    assert {r["file_path"] for r in spark.read.parquet(out).select("file_path").distinct().collect()} == rejected


def test_forecast_and_decisions_are_published(spark, out):
    decisions = pipelines.proactive_migration(spark, data_dir(), out_dir=out)
    assert rows(spark.read.parquet(f"{out}/decisions")) == rows(decisions)
    assert spark.read.text(f"{out}/report").count() == decisions.count()
    # Forecasts also cover clusters without a site record; the decided ones have ten steps each.
    steps = {r["cluster"]: r for r in spark.read.parquet(f"{out}/forecast").groupBy("cluster").agg(
        F.count("*").alias("n"), F.avg("pipelines_status_realtime_pipeline_latency").alias("qos")).collect()}
    decided = decisions.collect()
    assert decided and all(steps[r["cluster"]]["n"] == 10 and steps[r["cluster"]]["qos"] == pytest.approx(r["qos"]) for r in decided)


def test_placement_marks_its_runs_as_analysed(spark, out):
    decisions = tracking.placement_decision(spark, data_dir(), out_dir=out)
    decided = {r["run_id"] for r in decisions.collect()}
    marked = spark.read.parquet(f"{out}/runs").filter(F.col("run_id").isin(decided))
    assert {r["params"].get("analysed") for r in marked.collect()} == ({"True"} if decided else set())


def test_upload_is_logged_on_its_run(spark, out):
    upload = tracking.qos_upload(spark, data_dir(), out_dir=out).collect()
    runs = {r["run_id"]: r for r in spark.read.parquet(f"{out}/runs").collect()}
    assert upload and all(runs[r["run_id"]]["metrics"][f"avg_qos_{r['idx']}"] == r["avg_qos"] for r in upload)


def test_scoring_loads_the_stored_predictor(spark, out):
    models = pipelines.forecast_model_training(spark, data_dir(), model_dir=out)
    fitted = {r["cluster"] for r in models.collect()}
    scored = pipelines.batch_scoring(spark, data_dir(), model_dir=out)
    assert {r["cluster"] for r in scored.select("cluster").distinct().collect()} == fitted
