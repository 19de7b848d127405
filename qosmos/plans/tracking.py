"""Jobs over run records, model versions and logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.operators import decide
from qosmos.operators import evaluate as ev
from qosmos.operators import runs as rn
from qosmos.operators.aggregate import qos_summary
from qosmos.plans.telemetry import publish_decisions
from qosmos.sources.sinks import delivered
from qosmos.sources.tables import output_dir, read_table


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "runs")


def _forecasts(spark, tables_dir):
    return read_table(spark, tables_dir, "forecast_output")


def _telemetry(spark, tables_dir):
    return read_table(spark, tables_dir, "telemetry")


def _now(runs: DataFrame) -> DataFrame:
    """Default evaluation instant: the creation time of the newest run (one row)."""
    return runs.groupBy().agg(F.max("created").alias("_now"))


def runs_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir)
    return rn.runs_search(runs, F.lit(None).cast("timestamp"))


def runs_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir)
    d = runs.crossJoin(F.broadcast(_now(runs)))  # one row
    return rn.runs_latest(d, F.col("_now"))


def runs_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.runs_pending(_runs(spark, tables_dir))


def metrics_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.metrics_decode(_runs(spark, tables_dir))


def metrics_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.metrics_encode(qos_summary(_telemetry(spark, tables_dir)))


def model_resolve(spark: SparkSession, tables_dir: str, mode: str | int = "latest") -> DataFrame:
    return rn.model_resolve(read_table(spark, tables_dir, "model_versions"), mode)


def recommend_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.recommend_node(_runs(spark, tables_dir))


def node_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.node_recommendation(_runs(spark, tables_dir))


def qos_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.qos_spread(_runs(spark, tables_dir))


def select_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir)
    cand = runs.filter(F.map_contains_key("metrics", "val_loss")).select(
        "experiment", "run_id", "created", F.col("params")["model"].alias("model"),
        F.col("metrics")["val_loss"].alias("val_loss"),
    ).filter(~F.isnan("val_loss") & F.col("val_loss").isNotNull())
    return ev.select_best(cand)


def qos_upload(spark: SparkSession, tables_dir: str, experiment: str = rn.VIDEO_EXPERIMENT,
               run_name: str = "edge-team", out_dir: str | None = None) -> DataFrame:
    """Forecast QoS logged on the latest run; ``out_dir`` (a new folder by default) gets the upload and the updated run records."""
    out_dir = out_dir or output_dir(spark, "qos-upload")
    runs = _runs(spark, tables_dir)
    finished = runs.filter((F.col("experiment") == experiment) & (F.col("run_name") == run_name) & F.col("end_time").isNotNull())
    d = runs.crossJoin(F.broadcast(_now(finished)))  # one row
    upload = delivered(rn.qos_upload(_forecasts(spark, tables_dir), d, F.col("_now"), experiment, run_name), f"{out_dir}/upload")
    rn.log_upload(runs, upload).write.parquet(f"{out_dir}/runs")
    return upload


def forecast_run_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logs forecast steps as metrics of tracking runs.

    ``out_dir`` (a new folder by default) gets every logged value (``metrics``) and the
    updated run records (``runs``).
    """
    out_dir = out_dir or output_dir(spark, "forecast-run-log")
    runs = _runs(spark, tables_dir)
    logged = delivered(rn.forecast_run_log(_forecasts(spark, tables_dir), runs), f"{out_dir}/metrics")
    rn.log_metrics(runs, logged).write.parquet(f"{out_dir}/runs")
    return logged.drop("logged_at")


def placement_decision(spark: SparkSession, tables_dir: str, agg: str = "avg",
                       app: str = decide.DEFAULT_APP, out_dir: str | None = None) -> DataFrame:
    """Decisions for the pending run; ``out_dir`` (a new folder by default) gets them, their report and the run records.

    There the pending run is marked as analysed, also if none of its clusters is placed on a site.
    """
    out_dir = out_dir or output_dir(spark, "placement-decisions")
    runs = _runs(spark, tables_dir)
    pairs = rn.pending_pairs(runs, agg=agg)
    sites = read_table(spark, tables_dir, "sites")
    services = read_table(spark, tables_dir, "services")
    out = decide.decide(pairs.select("run_id", "idx", "cluster", "qos"), sites, services, app)
    out = out.select("run_id", "idx", "cluster", "display_name", "site_type", "qos", "migrate", "destination_site_id")
    decisions = publish_decisions(out, out_dir, app)
    rn.mark_analysed(runs, rn.runs_pending(runs.filter(F.col("experiment") == rn.VIDEO_EXPERIMENT))).write.parquet(f"{out_dir}/runs")
    return decisions


def error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = ev.forecast_pairs(_forecasts(spark, tables_dir), _telemetry(spark, tables_dir))
    return ev.error_metrics(pairs, ["cluster"])


def r2_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = ev.forecast_pairs(_forecasts(spark, tables_dir), _telemetry(spark, tables_dir))
    return ev.r2_residuals(pairs)


def loss_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = ev.forecast_pairs(_forecasts(spark, tables_dir), _telemetry(spark, tables_dir))
    return ev.loss_metrics(pairs)


def merge_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    from qosmos.operators.timeline import merge_timeline as merge

    return merge(_forecasts(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.

RUNS_SEARCH_SQL = """
SELECT run_id, experiment, end_time, rank FROM (
  SELECT *, row_number() OVER (ORDER BY end_time DESC NULLS LAST, run_id)::INTEGER AS rank
  FROM runs WHERE experiment = 'video-analytics'
) WHERE rank <= 100
"""

RUNS_LATEST_SQL = """
WITH c AS (SELECT * FROM runs WHERE end_time IS NOT NULL
           AND created > (SELECT max(created) FROM runs) - INTERVAL 300 SECOND)
SELECT experiment, run_name, run_id, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment, run_name ORDER BY end_time DESC, run_id DESC) AS k FROM c
) WHERE k = 1
"""

RUNS_PENDING_SQL = """
SELECT experiment, run_id, created FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY created DESC, run_id DESC) AS k FROM runs
) WHERE k = 1 AND coalesce(params['last_stage_completed'] = 'qos-upload', false) AND NOT map_contains(params, 'analysed')
"""

METRICS_DECODE_SQL = """
WITH e AS (SELECT run_id, metrics, unnest(map_entries(params)) AS e FROM runs WHERE experiment = 'video-analytics')
SELECT run_id, substr(e.key, 9)::INTEGER AS idx, e.value AS cluster,
       metrics['avg_qos_' || substr(e.key, 9)] AS avg_qos, metrics['max_qos_' || substr(e.key, 9)] AS max_qos
FROM e WHERE regexp_full_match(e.key, 'cluster_[0-9]+')
"""

MODEL_RESOLVE_SQL = """
SELECT model_name, version, stage, run_id, source FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC, stage DESC, run_id DESC, source DESC) AS k
  FROM model_versions
) WHERE k = 1
"""

_NODE_QOS = """
q AS (
  SELECT run_id, created, substr(e.key, 5)::INTEGER AS idx, e.value AS value FROM (
    SELECT run_id, created, unnest(map_entries(metrics)) AS e FROM runs WHERE experiment = 'predictor'
  ) WHERE regexp_full_match(e.key, 'qos_[0-9]+')
), g AS (
  SELECT run_id, max(value) AS max_qos, stddev_samp(value) AS std_dev, stddev_pop(value) AS population_std_dev,
         count(*)::INTEGER AS nodes FROM q GROUP BY run_id
), b AS (SELECT q.run_id, min(q.idx)::INTEGER AS idx FROM q JOIN g USING (run_id) WHERE q.value = g.max_qos GROUP BY q.run_id)
"""

QOS_SPREAD_SQL = "WITH " + _NODE_QOS + """
SELECT g.run_id, max_qos, b.idx AS max_qos_index, std_dev, population_std_dev, nodes FROM g JOIN b USING (run_id)
"""

RECOMMEND_NODE_SQL = "WITH " + _NODE_QOS + """
SELECT g.run_id, b.idx AS node_index, max_qos, max_qos > 25 AS recommend FROM g JOIN b USING (run_id)
"""

NODE_RECOMMENDATION_SQL = "WITH " + _NODE_QOS + """
, newest AS (SELECT run_id FROM runs WHERE experiment = 'predictor' ORDER BY created DESC, run_id DESC LIMIT 1)
SELECT g.run_id, b.idx AS node_index, max_qos, max_qos > 25 AS recommend
FROM g JOIN b USING (run_id) JOIN newest USING (run_id)
"""

SELECT_BEST_SQL = """
SELECT experiment, run_id, model, val_loss FROM (
  SELECT experiment, run_id, params['model'] AS model, metrics['val_loss'] AS val_loss,
         row_number() OVER (PARTITION BY experiment ORDER BY metrics['val_loss'], created DESC, run_id DESC) AS k
  FROM runs WHERE map_contains(metrics, 'val_loss') AND NOT (isnan(metrics['val_loss']) OR CAST(metrics['val_loss'] AS VARCHAR) ILIKE '%nan')
) WHERE k = 1
"""

_PAIRS = """
truth AS (
  SELECT cluster, epoch("timestamp")::BIGINT AS sec,
         avg(CASE WHEN (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL
                  ELSE pipelines_status_realtime_pipeline_latency END) AS t
  FROM telemetry WHERE cluster IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT f.cluster, f.pipelines_status_realtime_pipeline_latency AS p, truth.t
  FROM forecast_output f JOIN truth ON f.cluster = truth.cluster AND f."timestamp" = truth.sec
  WHERE f.cluster IS NOT NULL AND NOT (isnan(f.pipelines_status_realtime_pipeline_latency) OR CAST(f.pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') AND truth.t IS NOT NULL
), m AS (SELECT *, avg(t) OVER (PARTITION BY cluster) AS tm FROM pairs)
"""

ERROR_METRICS_SQL = "WITH " + _PAIRS + """
SELECT cluster, count(*)::BIGINT AS pairs, avg(abs(p - t)) AS mae, avg((p - t) ^ 2) AS mse, sqrt(avg((p - t) ^ 2)) AS rmse,
  avg(CASE WHEN t <> 0 THEN abs((p - t) / t) END) AS mape, avg(CASE WHEN t <> 0 THEN ((p - t) / t) ^ 2 END) AS mspe,
  CASE WHEN sum((t - tm) ^ 2) <> 0 THEN sqrt(sum((t - p) ^ 2)) / sqrt(sum((t - tm) ^ 2)) END AS rse
FROM m GROUP BY cluster
"""

R2_RESIDUALS_SQL = "WITH " + _PAIRS + """
SELECT cluster, count(*)::BIGINT AS pairs, avg(abs(t - p)) AS mae, avg((t - p) ^ 2) AS mse,
  CASE WHEN sum((t - tm) ^ 2) <> 0 THEN 1 - sum((t - p) ^ 2) / sum((t - tm) ^ 2) END AS r2, avg(t - p) AS mean_residual
FROM m GROUP BY cluster
"""

LOSS_METRICS_SQL = "WITH " + _PAIRS + """
SELECT cluster, avg(abs(p - t)) AS l1, avg((p - t) ^ 2) AS l2, 0.5 * avg(abs(p - t)) + 0.5 * avg((p - t) ^ 2) AS mix,
  avg(CASE WHEN abs(p - t) < 1 THEN 0.5 * (p - t) ^ 2 ELSE abs(p - t) - 0.5 END) AS smooth_l1
FROM m GROUP BY cluster
"""

MERGE_TIMELINE_SQL = """
SELECT "timestamp", cluster, pipelines_status_realtime_pipeline_latency FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY written_at DESC, source_file DESC, cluster DESC NULLS LAST,
    CASE WHEN (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL
         ELSE pipelines_status_realtime_pipeline_latency END DESC NULLS LAST) AS k
  FROM forecast_output
) WHERE k = 1
"""

QOS_UPLOAD_SQL = """
WITH f AS (SELECT * FROM forecast_output ORDER BY written_at DESC, source_file DESC LIMIT 1),
rows AS (SELECT coalesce(o.cluster, 'no_cluster') AS cluster, o.pipelines_status_realtime_pipeline_latency AS l
         FROM forecast_output o JOIN f ON o.source_file = f.source_file
         WHERE NOT (isnan(o.pipelines_status_realtime_pipeline_latency) OR CAST(o.pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')),
s AS (SELECT cluster, avg(l) AS avg_qos, max(l) AS max_qos FROM rows GROUP BY cluster),
r AS (SELECT *, (row_number() OVER (ORDER BY cluster) - 1)::INTEGER AS idx FROM s),
run AS (SELECT run_id FROM runs WHERE experiment = 'video-analytics' AND run_name = 'edge-team' AND end_time IS NOT NULL
        AND created > (SELECT max(created) FROM runs WHERE experiment = 'video-analytics' AND run_name = 'edge-team'
                         AND end_time IS NOT NULL) - INTERVAL 300 SECOND ORDER BY end_time DESC, run_id DESC LIMIT 1)
SELECT run.run_id, idx, cluster, avg_qos, max_qos FROM r CROSS JOIN run
"""

FORECAST_RUN_LOG_SQL = """
WITH f AS (
  SELECT source_file, coalesce(cluster, 'no_cluster') AS cluster, pipelines_status_realtime_pipeline_latency AS l,
    dense_rank() OVER (PARTITION BY source_file, coalesce(cluster, 'no_cluster') ORDER BY timestamp)::INTEGER AS step
  FROM forecast_output
), w AS (SELECT source_file, max(written_at) AS written FROM forecast_output GROUP BY ALL),
linked AS (
  SELECT source_file, arg_max(run_id, (end_time, run_id)) AS run_id
  FROM w JOIN runs ON end_time <= written WHERE experiment = 'video-analytics' AND run_name = 'edge-team' GROUP BY ALL
)
SELECT source_file, cluster, step, run_id, 'prediction_' || cluster || '_step' || step AS metric, avg(l) AS value
FROM f JOIN linked USING (source_file) WHERE CAST(l AS VARCHAR) NOT ILIKE '%nan' GROUP BY ALL
"""

PLACEMENT_DECISION_SQL = """
WITH newest AS (
  SELECT * FROM runs WHERE experiment = 'video-analytics' ORDER BY created DESC, run_id DESC LIMIT 1
), pend AS (
  SELECT * FROM newest WHERE coalesce(params['last_stage_completed'] = 'qos-upload', false)
    AND NOT map_contains(params, 'analysed')
), e AS (SELECT run_id, metrics, unnest(map_entries(params)) AS e FROM pend),
pairs AS (
  SELECT run_id, substr(e.key, 9)::INTEGER AS idx, e.value AS cluster, metrics['avg_qos_' || substr(e.key, 9)] AS qos
  FROM e WHERE regexp_full_match(e.key, 'cluster_[0-9]+')
),
ws AS (SELECT * FROM sites WHERE starts_with(description, 'Worker cluster')),
svc AS (
  SELECT DISTINCT s.site_id FROM services s JOIN ws ON s.site_id = ws.site_id
  WHERE s.name = 'video-analytics - ' || ws.display_name
),
plan AS (
  SELECT site_id, coalesce(lead(site_id) OVER (ORDER BY position),
    first_value(site_id) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS next_site_id
  FROM ws
), d AS (
  SELECT pairs.*, ws.display_name, ws.site_type,
    coalesce(CASE WHEN ws.site_type = 'edge' THEN qos > 0.2 WHEN ws.site_type = 'cloud' THEN qos < 0.045 END, false) AS migrate,
    plan.next_site_id
  FROM pairs JOIN ws ON pairs.cluster = ws.site_id JOIN svc ON svc.site_id = pairs.cluster
  JOIN plan ON plan.site_id = pairs.cluster WHERE qos IS NOT NULL
)
SELECT run_id, idx, cluster, display_name, site_type, qos, migrate, CASE WHEN migrate THEN next_site_id END AS destination_site_id
FROM d
"""

METRICS_ENCODE_SQL = """
WITH s AS (
  SELECT coalesce(cluster, 'no_cluster') AS cluster, avg(pipelines_status_realtime_pipeline_latency) AS a,
         max(pipelines_status_realtime_pipeline_latency) AS m
  FROM telemetry
  WHERE NOT (isnan(pipelines_status_realtime_pipeline_latency)
             OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')
  GROUP BY 1
), r AS (SELECT *, (row_number() OVER (ORDER BY cluster) - 1)::VARCHAR AS i FROM s)
SELECT map_from_entries(list({'k': 'cluster_' || i, 'v': cluster}) || [{'k': 'last_stage_completed', 'v': 'qos-upload'}])
         AS params,
       map_from_entries(list({'k': 'avg_qos_' || i, 'v': a}) || list({'k': 'max_qos_' || i, 'v': m})) AS metrics
FROM r
"""
