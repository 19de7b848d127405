"""Run history: search, latest and pending runs, indexed metric maps, model versions.

Runs carry string parameters and float metrics as maps. Indexed entries such as
``cluster_3`` / ``avg_qos_3`` are unpacked with ``explode`` on the map and joined back
on the index, so any number of clusters per run works.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null
from qosmos.operators import sequence as seq
from qosmos.operators.aggregate import string_rank
from qosmos.operators.review import forecast_steps
from qosmos.schema import CLUSTER, LATENCY, NO_CLUSTER

VIDEO_EXPERIMENT = "video-analytics"
PREDICTOR_EXPERIMENT = "predictor"
UPLOAD_STAGE = "qos-upload"
RECENT_S = 300
MAX_RESULTS = 100


def _ts(now: dt.datetime | Column | str) -> Column:
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def runs_search(runs: DataFrame, now: dt.datetime | Column, experiments: Sequence[str] = (VIDEO_EXPERIMENT,),
                statuses: Sequence[str] | None = None, age_s: int | None = None,
                max_results: int = MAX_RESULTS) -> DataFrame:
    """Runs of the experiments matching status and recency, newest-finished first, top ``max_results``.

    The limit is the feature (a top-k listing); Spark keeps the best k per task and merges.
    """
    d = runs.filter(F.col("experiment").isin(list(experiments)))
    if statuses is not None:
        d = d.filter(F.col("status").isin(list(statuses)))
    if age_s is not None:
        d = d.filter(F.col("created") > _ts(now) - F.make_dt_interval(secs=F.lit(age_s)))
    top = d.orderBy(F.col("end_time").desc_nulls_last(), F.col("run_id").asc()).limit(max_results)
    w = Window.orderBy(F.col("end_time").desc_nulls_last(), F.col("run_id").asc())
    return top.select("run_id", "experiment", "end_time", F.row_number().over(w).cast("int").alias("rank"))


def runs_latest(runs: DataFrame, now: dt.datetime | Column, age_s: int = RECENT_S) -> DataFrame:
    """Per (experiment, run_name): the finished run with the latest end among recent ones."""
    d = runs.filter((F.col("created") > _ts(now) - F.make_dt_interval(secs=F.lit(age_s)))
                    & F.col("end_time").isNotNull())
    out = d.groupBy("experiment", "run_name").agg(F.max(F.struct("end_time", "run_id")).alias("_b"))
    return out.select("experiment", "run_name", F.col("_b")["run_id"].alias("run_id"),
                      F.col("_b")["end_time"].alias("end_time"))


def newest_runs(runs: DataFrame) -> DataFrame:
    """The newest run per experiment (greatest created, then run_id), all columns."""
    pick = runs.groupBy("experiment").agg(F.max(F.struct("created", "run_id"))["run_id"].alias("run_id"))
    return runs.join(pick, ["experiment", "run_id"], "left_semi")


def is_pending(params: Column) -> Column:
    return (F.coalesce(params["last_stage_completed"] == F.lit(UPLOAD_STAGE), F.lit(False))
            & ~F.map_contains_key(params, "analysed"))


def runs_pending(runs: DataFrame) -> DataFrame:
    """Per experiment, its newest run when uploaded and not yet analysed."""
    newest = newest_runs(runs)
    return newest.filter(is_pending(F.col("params"))).select("experiment", "run_id", "created")


def indexed_entries(m: Column, prefix: str) -> Column:
    """Array of (idx, value) for map keys ``{prefix}{whole number}``."""
    pattern = f"^{prefix}[0-9]+$"
    entries = F.filter(F.map_entries(m), lambda e: e["key"].rlike(pattern))
    return F.transform(entries, lambda e: F.struct(
        F.substr(e["key"], F.lit(len(prefix) + 1)).cast("int").alias("idx"), e["value"].alias("value"),
        F.substr(e["key"], F.lit(len(prefix) + 1)).alias("suffix"),
    ))


def metrics_decode(runs: DataFrame, experiment: str = VIDEO_EXPERIMENT) -> DataFrame:
    """One row per run and cluster index: cluster id and its avg / max latency metrics."""
    d = runs.filter(F.col("experiment") == experiment)
    d = d.select("run_id", "metrics", F.explode(indexed_entries(F.col("params"), "cluster_")).alias("_e"))
    idx = F.col("_e")["idx"]
    key = F.col("_e")["suffix"]
    return d.select(
        "run_id",
        idx.alias("idx"),
        F.col("_e")["value"].alias("cluster"),
        F.col("metrics")[F.concat(F.lit("avg_qos_"), key)].alias("avg_qos"),
        F.col("metrics")[F.concat(F.lit("max_qos_"), key)].alias("max_qos"),
    )


def metrics_encode(summary: DataFrame) -> DataFrame:
    """Flattens per-cluster (cluster, avg, max) into one run record of indexed params and metrics.

    The record holds every cluster by definition, so its size is the cluster count.
    """
    ranked = string_rank(summary, "cluster", out="i")
    key = F.col("i").cast("string")
    g = ranked.groupBy().agg(
        F.collect_list(F.struct(F.concat(F.lit("cluster_"), key).alias("k"), F.col("cluster").alias("v"))).alias("_p"),
        F.collect_list(F.struct(F.concat(F.lit("avg_qos_"), key).alias("k"), F.col("avg").alias("v"))).alias("_a"),
        F.collect_list(F.struct(F.concat(F.lit("max_qos_"), key).alias("k"), F.col("max").alias("v"))).alias("_m"),
    )
    params = F.map_concat(
        F.map_from_entries(F.col("_p")),
        F.create_map(F.lit("last_stage_completed"), F.lit(UPLOAD_STAGE)),
    )
    metrics = F.map_from_entries(F.concat("_a", "_m"))
    return g.select(params.alias("params"), metrics.alias("metrics"))


def model_resolve(versions: DataFrame, mode: str | int = "latest") -> DataFrame:
    """One version per model: a pinned number, the latest, or the latest in Production."""
    cols = ["version", "stage", "run_id", "source"]
    if isinstance(mode, int) or (isinstance(mode, str) and mode.isdigit()):
        d = versions.filter(F.col("version") == int(mode))
    elif mode == "latest":
        d = versions
    elif mode == "production":
        d = versions.filter(F.col("stage") == "Production")
    else:
        raise ValueError("mode must be a version number, 'latest' or 'production'")
    out = d.groupBy("model_name").agg(F.max(F.struct(*cols)).alias("_b"))
    return out.select("model_name", *[F.col("_b")[c].alias(c) for c in cols])


def node_qos(runs: DataFrame, experiment: str = PREDICTOR_EXPERIMENT) -> DataFrame:
    """(run_id, idx, value) for each metric ``qos_{i}`` of the experiment's runs."""
    d = runs.filter(F.col("experiment") == experiment)
    d = d.select("run_id", F.explode(indexed_entries(F.col("metrics"), "qos_")).alias("_e"))
    return d.select("run_id", F.col("_e")["idx"].alias("idx"), F.col("_e")["value"].alias("value"))


def qos_spread(runs: DataFrame) -> DataFrame:
    """Per predictor run: best node QoS, its first index, sample and population deviation, nodes."""
    q = node_qos(runs)
    out = q.groupBy("run_id").agg(
        F.max(F.struct(F.col("value"), (-F.col("idx")).alias("_ni"))).alias("_b"),
        F.stddev_samp("value").alias("std_dev"),
        F.stddev_pop("value").alias("population_std_dev"),
        F.count(F.lit(1)).cast("int").alias("nodes"),
    )
    return out.select("run_id", F.col("_b")["value"].alias("max_qos"), (-F.col("_b")["_ni"]).cast("int").alias("max_qos_index"),
                      "std_dev", "population_std_dev", "nodes")


def recommend_node(runs: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Per predictor run: the best node and whether its QoS beats the threshold."""
    s = qos_spread(runs)
    return s.select("run_id", F.col("max_qos_index").alias("node_index"), "max_qos",
                    (F.col("max_qos") > threshold).alias("recommend"))


def node_recommendation(runs: DataFrame, threshold: float = 25.0) -> DataFrame:
    """The recommendation of the newest predictor run only."""
    newest = newest_runs(runs.filter(F.col("experiment") == PREDICTOR_EXPERIMENT)).select("run_id")
    rec = recommend_node(runs, threshold)
    return rec.join(newest, "run_id", "left_semi")


def upload_run(runs: DataFrame, now: dt.datetime | Column, experiment: str = VIDEO_EXPERIMENT,
               run_name: str = "edge-team", age_s: int = RECENT_S) -> DataFrame:
    """The run to attach uploads to: recent, finished, latest end (ties: greatest run_id)."""
    d = runs.filter((F.col("experiment") == experiment) & (F.col("run_name") == run_name))
    latest = runs_latest(d, now, age_s)
    return latest.select("run_id")


def newest_file_summary(forecasts: DataFrame) -> DataFrame:
    """Per cluster of the newest forecast file: avg and max latency, and the cluster's rank."""
    from qosmos.operators.aggregate import qos_summary

    newest = forecasts.groupBy().agg(F.max(F.struct("written_at", "source_file"))["source_file"].alias("source_file"))
    rows = forecasts.join(F.broadcast(newest), "source_file", "left_semi")
    s = qos_summary(rows)
    return string_rank(s, "cluster", out="idx")


def qos_upload(forecasts: DataFrame, runs: DataFrame, now: dt.datetime | Column,
               experiment: str = VIDEO_EXPERIMENT, run_name: str = "edge-team") -> DataFrame:
    """Indexed cluster ids and latency aggregates of the newest forecast file, for the upload run."""
    s = newest_file_summary(forecasts)
    run = upload_run(runs, now, experiment, run_name)
    d = s.crossJoin(F.broadcast(run))  # at most one run row
    return d.select("run_id", "idx", "cluster", F.col("avg").alias("avg_qos"), F.col("max").alias("max_qos"))


def forecast_run_log(forecasts: DataFrame, runs: DataFrame, experiment: str = VIDEO_EXPERIMENT, run_name: str = "edge-team") -> DataFrame:
    """The steps of each forecast file as metrics of the run that had finished last when the file was written.

    Returns ``source_file``, ``cluster``, ``step``, ``run_id``, ``metric``, ``value`` (mean
    latency of the step) and ``logged_at`` (when the file was written). Files written before
    any run of that name had finished give no rows.
    """
    files = forecasts.groupBy("source_file").agg(F.max("written_at").alias("logged_at"))
    finished = runs.filter((F.col("experiment") == experiment) & (F.col("run_name") == run_name) & F.col("end_time").isNotNull())
    linked = seq.latest_before(files, finished.select(F.col("end_time").alias("logged_at"), "run_id"), [], "logged_at", seq.time_block("logged_at", 3_600))
    linked = linked.select("source_file", "logged_at", F.col("latest")["run_id"].alias("run_id")).filter(F.col("run_id").isNotNull())
    steps = forecast_steps(forecasts.withColumn(CLUSTER, F.coalesce(CLUSTER, F.lit(NO_CLUSTER))))
    values = steps.groupBy("source_file", CLUSTER, "step").agg(F.avg(nan_to_null(LATENCY)).alias("value")).filter(F.col("value").isNotNull())
    metric = F.concat(F.lit("prediction_"), CLUSTER, F.lit("_step"), F.col("step").cast("string"))
    return values.join(linked, "source_file").select("source_file", CLUSTER, "step", "run_id", metric.alias("metric"), "value", "logged_at")


def log_metrics(runs: DataFrame, logged: DataFrame) -> DataFrame:
    """The run table with the metrics ``(run_id, metric, value, logged_at, source_file)``; of a metric logged several times, the latest value counts."""
    latest = logged.groupBy("run_id", "metric").agg(F.max_by("value", F.struct("logged_at", "source_file")).alias("value"))
    per_run = latest.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics"))
    return _merge_maps(runs, per_run.select("run_id", F.create_map().cast("map<string,string>").alias("params"), "metrics"))


def pending_pairs(runs: DataFrame, experiment: str = VIDEO_EXPERIMENT, agg: str = "avg") -> DataFrame:
    """(run_id, idx, cluster, qos) of the experiment's newest run when it is pending."""
    newest = newest_runs(runs.filter(F.col("experiment") == experiment))
    pend = newest.filter(is_pending(F.col("params")))
    d = pend.select("run_id", "metrics", F.explode(indexed_entries(F.col("params"), "cluster_")).alias("_e"))
    idx = F.col("_e")["idx"]
    qos = F.col("metrics")[F.concat(F.lit(f"{agg}_qos_"), F.col("_e")["suffix"])]
    return d.select("run_id", idx.alias("idx"), F.col("_e")["value"].alias("cluster"), qos.alias("qos")).filter(
        F.col("qos").isNotNull()
    )


def _merge_maps(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Applies per-run (params, metrics) additions; new keys win over old ones."""
    u = updates.select("run_id", F.col("params").alias("_np"), F.col("metrics").alias("_nm"))
    d = runs.join(u, "run_id", "left")

    def merged(old, new):
        return F.when(F.col(new).isNull(), F.col(old)).otherwise(
            F.map_from_entries(F.concat(
                F.filter(F.map_entries(F.col(old)), lambda e: ~F.array_contains(F.map_keys(F.col(new)), e["key"])),
                F.map_entries(F.col(new)))))
    return d.select(*[merged("params", "_np").alias("params") if c == "params"
                      else merged("metrics", "_nm").alias("metrics") if c == "metrics" else F.col(c)
                      for c in runs.columns])


def log_upload(runs: DataFrame, upload: DataFrame) -> DataFrame:
    """The run table after logging an upload: ``cluster_{idx}`` params, ``avg_qos_{idx}`` and
    ``max_qos_{idx}`` metrics, and ``last_stage_completed = 'qos-upload'`` on its run."""
    idx = F.col("idx").cast("string")
    per_run = upload.groupBy("run_id").agg(
        F.map_from_entries(F.concat(
            F.collect_list(F.struct(F.concat(F.lit("cluster_"), idx).alias("k"), F.col("cluster").alias("v"))),
            F.array(F.struct(F.lit("last_stage_completed").alias("k"), F.lit(UPLOAD_STAGE).alias("v"))),
        )).alias("params"),
        F.map_from_entries(F.concat(
            F.collect_list(F.struct(F.concat(F.lit("avg_qos_"), idx).alias("k"), F.col("avg_qos").alias("v"))),
            F.collect_list(F.struct(F.concat(F.lit("max_qos_"), idx).alias("k"), F.col("max_qos").alias("v"))),
        )).alias("metrics"),
    )
    return _merge_maps(runs, per_run)


def mark_analysed(runs: DataFrame, decided: DataFrame) -> DataFrame:
    """The run table after marking each run of ``decided (run_id)`` with ``analysed = 'True'``."""
    ids = decided.select("run_id").distinct().select(
        "run_id",
        F.create_map(F.lit("analysed"), F.lit("True")).alias("params"),
        F.create_map().cast("map<string,double>").alias("metrics"),
    )
    return _merge_maps(runs, ids)
