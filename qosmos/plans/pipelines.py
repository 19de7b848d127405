"""End-to-end jobs: training and inference sets, forecasts, proactive decisions, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.operators import archive, decide, prepare
from qosmos.plans.telemetry import PLACEMENT_CTES, TELEMETRY_ORDER_SQL, publish_decisions
from qosmos.sources.sinks import save_params
from qosmos.sources.tables import materialize, output_dir, read_table
from qosmos.sources.versions import replace_output, replaced


def _telemetry(spark, tables_dir):
    return read_table(spark, tables_dir, "telemetry")


def training_set_build(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Appends the training rows of the telemetry to the training archive (a new one by default) and returns it."""
    rows = prepare.training_set(_telemetry(spark, tables_dir))
    return archive.archive_append(spark, archive_dir or output_dir(spark, "training-archive"), rows, ("timestamp", "cluster"))


def inference_set_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete series for the predictor, one folder per cluster, and the numbers of NULLs before clusters were dropped.

    They become the newest versions of ``series`` and ``nulls`` in ``out_dir`` (a new folder by default).
    """
    out_dir = out_dir or output_dir(spark, "inference-set")
    series, nulls = prepare.inference_set(_telemetry(spark, tables_dir))
    replace_output(nulls, f"{out_dir}/nulls")
    replace_output(series, f"{out_dir}/series", key="cluster", fmt="csv")
    return series


def latency_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training, validation and test rows of the latency forecaster, each set in a folder of its own.

    They become the newest version in ``out_dir`` (a new folder by default).
    """
    rows = prepare.latency_training_set(_telemetry(spark, tables_dir))
    return spark.read.schema(rows.schema).parquet(replace_output(rows, out_dir or output_dir(spark, "latency-training-set"), key="split"))


def forecast_publish(spark: SparkSession, tables_dir: str, output_len: int = 10, out_dir: str | None = None) -> DataFrame:
    """The next latencies of each cluster, written as the newest version in ``out_dir`` (a new folder by default)."""
    series = prepare.inference_set(_telemetry(spark, tables_dir))[0]
    return replaced(prepare.naive_forecast(series, output_len=output_len), out_dir or output_dir(spark, "forecast"))


def forecast_rows(spark: SparkSession, tables_dir: str, output_len: int = 10) -> DataFrame:
    series = prepare.inference_set(_telemetry(spark, tables_dir))[0]
    return prepare.naive_forecast(series, output_len=output_len, with_step=True)


def proactive_migration(spark: SparkSession, tables_dir: str, agg: str = "avg",
                        app: str = decide.DEFAULT_APP, out_dir: str | None = None) -> DataFrame:
    """Forecast each cluster's latency, aggregate the forecast, decide by site rule and next site.

    The forecast and the decisions are written to ``out_dir`` (a new folder by default).
    """
    out_dir = out_dir or output_dir(spark, "proactive-decisions")
    forecast = forecast_publish(spark, tables_dir, out_dir=f"{out_dir}/forecast")
    qos = prepare.forecast_qos(forecast, agg)
    sites = read_table(spark, tables_dir, "sites")
    services = read_table(spark, tables_dir, "services")
    return publish_decisions(decide.decide(qos, sites, services, app), out_dir, app)


def lstm_training_set(spark: SparkSession, tables_dir: str, scaler_dir: str | None = None) -> DataFrame:
    """Scaled windows per cluster; the scaler parameters are stored in ``scaler_dir`` (a new folder by default)."""
    windows, scalers = prepare.lstm_training_set(_telemetry(spark, tables_dir))
    save_params(scalers, scaler_dir or output_dir(spark, "window-scalers"))
    return windows


def batch_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores the windows of the telemetry with the scalers and models stored in ``model_dir``.

    Nothing is refitted; a cluster without stored state is an error. Without a folder, a
    first model version is fitted on the same telemetry and stored before it scores.
    """
    tel = _telemetry(spark, tables_dir)
    buckets = materialize(prepare.resample_training(prepare.training_set(tel)))
    if model_dir is None:
        model_dir = output_dir(spark, "predictor")
        windows, scalers = prepare.lstm_training_set(tel, buckets=buckets)
        prepare.save_predictor(model_dir, scalers, prepare.fit_window_models(windows))
    return prepare.batch_scoring(tel, *prepare.load_predictor(spark, model_dir), buckets=buckets)


def forecast_model_training(spark: SparkSession, tables_dir: str,
                            ridges: tuple[float, ...] = (1e-4, 1e-2, 1.0), model_dir: str | None = None) -> DataFrame:
    """Per cluster, candidate ridge models on the windowed training set; the best by
    validation loss is kept (later candidate wins ties), with its losses.

    The kept models and their scalers are stored as a model version in ``model_dir`` (a new
    folder by default), from which ``batch_scoring`` loads them.
    """
    from qosmos.operators import forecast as fc

    windows, scalers = prepare.lstm_training_set(_telemetry(spark, tables_dir))
    windows = materialize(windows)
    feats = F.flatten(F.array(*[F.col(f"x_{c}") for c in prepare.LSTM_INPUTS]))
    w = windows.withColumn("_f", feats).withColumn("_t", F.array("y")).withColumnRenamed("cluster", "series_id")
    n = 10 * len(prepare.LSTM_INPUTS)
    cands = []
    gram = materialize(fc.gram_table(w.filter(prepare.is_fitted_on()), "_f", "_t", n, 1))
    for i, r in enumerate(ridges):
        p = fc.solve_gram(gram, n, 1, ridge=r)
        scored = w.join(p, "series_id").withColumn("_p", F.element_at(fc.linear_yhat("_f"), 1))
        err = (F.col("_p") - F.col("y")) ** 2
        loss = scored.groupBy("series_id").agg(
            F.avg(F.when(F.col("split") == "train", err)).alias("train_loss"),
            F.avg(F.when(F.col("split") == "validation", err)).alias("val_loss"),
        )
        cands.append(p.join(loss, "series_id").withColumn("ridge", F.lit(r)).withColumn("_ord", F.lit(i)))
    u = cands[0]
    for c in cands[1:]:
        u = u.unionByName(c)
    u = u.filter(F.col("val_loss").isNotNull())
    best = u.groupBy("series_id").agg(F.max(F.struct((-F.col("val_loss")).alias("_nl"), F.col("_ord"))).alias("_b"))
    out = u.join(best, "series_id").filter(F.col("_ord") == F.col("_b")["_ord"])
    model_dir = model_dir or output_dir(spark, "predictor")
    prepare.save_predictor(model_dir, scalers, out.select(F.col("series_id").alias("cluster"), "ridge", "W", "b", "train_loss", "val_loss"))
    return prepare.load_predictor(spark, model_dir)[1]


def archive_append(spark: SparkSession, tables_dir: str, cutoff_hours: float = 24.0, archive_dir: str | None = None) -> DataFrame:
    """The archive after appending the newest exports: rows exported within ``cutoff_hours``
    of the latest export form the batch, earlier rows the archive (a new one by default)."""
    tel = _telemetry(spark, tables_dir)
    latest = tel.agg(F.unix_micros(F.max("exported_at"))).first()[0]
    cut = F.timestamp_micros(F.lit(latest - int(cutoff_hours * 3_600_000_000)))
    path = archive_dir or output_dir(spark, "archive")
    archive.archive_append(spark, path, tel.filter(F.col("exported_at") <= cut))
    return archive.archive_append(spark, path, tel.filter(F.col("exported_at") > cut))


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.


_DOUBLES = ["pipelines_status_avg_fps", "pipelines_status_avg_pipeline_latency",
            "pipelines_status_count_pipeline_latency", "pipelines_status_elapsed_time", "pipelines_status_frame_count",
            "pipelines_status_realtime_pipeline_latency", "pipelines_status_sum_pipeline_latency",
            "pipelines_status_idelta_fps", "node_cpu_usage", "node_mem_usage", "pipelines_server_cpu_usage",
            "pipelines_server_mem_usage"]
_NS = _DOUBLES[8:]


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {c} END"


_CLEAN_TELEMETRY = ("d AS (SELECT * REPLACE (" + ", ".join(f"{_nan_free(c)} AS {c}" for c in _DOUBLES)
                    + ") FROM telemetry WHERE cluster IS NOT NULL)")
_ANY_NS = "(" + " OR ".join(f"{c} IS NOT NULL" for c in _NS) + ")"


def _fill(cols, part, order, backfill):
    nb, out = [], []
    for c in cols:
        nb.append(f"last_value(CASE WHEN {c} IS NOT NULL THEN r END IGNORE NULLS) OVER up AS pr_{c}")
        nb.append(f"last_value({c} IGNORE NULLS) OVER up AS pv_{c}")
        nb.append(f"first_value(CASE WHEN {c} IS NOT NULL THEN r END IGNORE NULLS) OVER dn AS nr_{c}")
        nb.append(f"first_value({c} IGNORE NULLS) OVER dn AS nv_{c}")
        e = (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL "
             f"THEN pv_{c} + (nv_{c} - pv_{c}) * (r - pr_{c}) / (nr_{c} - pr_{c}) WHEN pv_{c} IS NOT NULL THEN pv_{c}")
        e += f" WHEN nv_{c} IS NOT NULL THEN nv_{c} END" if backfill else " END"
        out.append(f"{e} AS {c}")
    windows = (f"WINDOW up AS (PARTITION BY {part} ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
               f"dn AS (PARTITION BY {part} ORDER BY r ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    return ", ".join(nb), ", ".join(out), windows


_INF_NB, _INF_FILL, _INF_WIN = _fill(_NS, "cluster", None, True)

_INFERENCE_CTES = "WITH " + _CLEAN_TELEMETRY + f"""
, nodes AS (
  SELECT * FROM (
    SELECT "timestamp", cluster, {", ".join(_NS)},
      row_number() OVER (PARTITION BY "timestamp", cluster ORDER BY exported_at, source_file NULLS FIRST, {TELEMETRY_ORDER_SQL.split("source_file NULLS FIRST, ", 1)[1]}) AS k
    FROM d WHERE {_ANY_NS}
  ) WHERE k = 1
), p AS (
  SELECT d.* EXCLUDE ({", ".join(_NS)}), {", ".join("n." + c for c in _NS)},
         row_number() OVER (PARTITION BY d.cluster ORDER BY d."timestamp", d.pipeline_id) AS r
  FROM d LEFT JOIN nodes n ON d."timestamp" = n."timestamp" AND d.cluster = n.cluster
  WHERE d.pipeline_id IS NOT NULL
), nb AS (SELECT *, {_INF_NB} FROM p {_INF_WIN}),
filled AS (SELECT "timestamp", cluster, pipelines_status_avg_fps, pipelines_status_avg_pipeline_latency,
                  pipelines_status_realtime_pipeline_latency, {_INF_FILL} FROM nb),
agg AS (
  SELECT "timestamp", cluster, avg(pipelines_status_avg_fps) AS pipelines_status_avg_fps,
    avg(pipelines_status_avg_pipeline_latency) AS pipelines_status_avg_pipeline_latency,
    {", ".join(f"avg({c}) AS {c}" for c in _NS)}, count(*) AS number_pipelines,
    avg(pipelines_status_realtime_pipeline_latency) AS pipelines_status_realtime_pipeline_latency
  FROM filled GROUP BY "timestamp", cluster
), good AS (
  SELECT cluster FROM agg GROUP BY cluster
  HAVING count(*) >= 10 AND epoch(max("timestamp")) - epoch(min("timestamp")) >= 270
     AND count_if(pipelines_status_avg_fps IS NULL OR pipelines_status_avg_pipeline_latency IS NULL
        OR {" OR ".join(f"{c} IS NULL" for c in _NS)} OR pipelines_status_realtime_pipeline_latency IS NULL) = 0
), inference AS (SELECT agg.* FROM agg JOIN good USING (cluster)),
latest AS (
  SELECT cluster, arg_max(pipelines_status_realtime_pipeline_latency, "timestamp") AS lat, max("timestamp") AS ts
  FROM inference GROUP BY cluster
), fc AS (
  SELECT (epoch(ts)::BIGINT + 30 * s.step)::BIGINT AS "timestamp", cluster, s.step::INTEGER AS step,
         lat AS pipelines_status_realtime_pipeline_latency
  FROM latest CROSS JOIN (SELECT unnest(range(1, 11)) AS step) s
)
"""

INFERENCE_SET_BUILD_SQL = _INFERENCE_CTES + "SELECT * FROM inference"

LATENCY_TRAINING_SET_SQL = _INFERENCE_CTES + """
, s AS (SELECT cluster, min("timestamp") AS a, max("timestamp") AS b, row_number() OVER (ORDER BY cluster) AS k FROM agg GROUP BY cluster),
days AS (SELECT *, CASE WHEN k > 1 THEN floor((32400 + epoch(b) - epoch(a)) / 86400) + 1 ELSE floor(epoch(b) / 86400) + 1 END AS used FROM s),
moved AS (SELECT cluster, CASE WHEN k > 1 THEN to_seconds((sum(used) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 86400 + 32400 - epoch(a))::BIGINT) ELSE INTERVAL 0 SECOND END AS shift FROM days),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY "timestamp") - 1 AS r, floor(count(*) OVER (PARTITION BY cluster) * 0.8::DOUBLE) AS t FROM agg)
SELECT r."timestamp" + shift AS date, cluster, "timestamp", pipelines_status_avg_fps, pipelines_status_avg_pipeline_latency, node_cpu_usage, node_mem_usage,
  pipelines_server_cpu_usage, pipelines_server_mem_usage, number_pipelines, pipelines_status_realtime_pipeline_latency,
  CASE WHEN r < floor(t * 0.9::DOUBLE) THEN 'train' WHEN r < t THEN 'validation' ELSE 'test' END AS split
FROM r JOIN moved USING (cluster)
"""

FORECAST_PUBLISH_SQL = _INFERENCE_CTES + 'SELECT "timestamp", cluster, pipelines_status_realtime_pipeline_latency FROM fc'

FORECAST_ROWS_SQL = _INFERENCE_CTES + 'SELECT "timestamp", cluster, step, pipelines_status_realtime_pipeline_latency FROM fc'

PROACTIVE_MIGRATION_SQL = _INFERENCE_CTES + ", " + PLACEMENT_CTES.replace("q AS (", "q_obs AS (", 1) + """
, q AS (SELECT cluster, avg(pipelines_status_realtime_pipeline_latency) AS qos FROM fc GROUP BY cluster)
, dd AS (
  SELECT q.cluster, ws.display_name, ws.site_type, q.qos,
    coalesce(CASE WHEN ws.site_type = 'edge' THEN q.qos > 0.2 WHEN ws.site_type = 'cloud' THEN q.qos < 0.045 END, false) AS migrate,
    plan.next_site_id
  FROM q JOIN ws ON q.cluster = ws.site_id JOIN svc ON svc.site_id = q.cluster JOIN plan ON plan.site_id = q.cluster
)
SELECT cluster, display_name, site_type, qos, migrate, CASE WHEN migrate THEN next_site_id END AS destination_site_id FROM dd
"""

_FEATURES = [c for c in _DOUBLES if c not in _NS]
_TR_NB, _TR_FILL, _TR_WIN = _fill(_NS, "cluster", None, False)
_ORDER_DESC = TELEMETRY_ORDER_SQL.replace("NULLS FIRST", "DESC NULLS LAST").replace(
    '"timestamp", exported_at,', '"timestamp" DESC, exported_at DESC,')

TRAINING_SET_BUILD_SQL = "WITH " + _CLEAN_TELEMETRY + f"""
, feat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "timestamp", cluster ORDER BY {_ORDER_DESC}) AS k
                          FROM d) WHERE k = 1),
f2 AS (
  SELECT "timestamp", cluster, pipeline_id IS NULL AS idle, coalesce(pipeline_id, '0') AS pipeline_id,
    {", ".join(f"CASE WHEN pipeline_id IS NULL THEN coalesce({c}, 0.0) ELSE {c} END AS {c}" for c in _FEATURES)},
    CASE WHEN pipeline_id IS NULL THEN coalesce(pipelines_status_start_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         ELSE pipelines_status_start_time END AS pipelines_status_start_time
  FROM feat
), f3 AS (SELECT * FROM f2 WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*_FEATURES, "pipelines_status_start_time"])}),
tgt AS (SELECT * FROM (SELECT "timestamp", cluster, {", ".join(_NS)},
                              row_number() OVER (PARTITION BY "timestamp", cluster ORDER BY {TELEMETRY_ORDER_SQL}) AS k
                       FROM d WHERE {_ANY_NS}) WHERE k = 1),
j AS (
  SELECT f3.*, tgt.node_cpu_usage, tgt.node_mem_usage,
    CASE WHEN idle THEN 0.0 ELSE tgt.pipelines_server_cpu_usage END AS pipelines_server_cpu_usage,
    CASE WHEN idle THEN 0.0 ELSE tgt.pipelines_server_mem_usage END AS pipelines_server_mem_usage,
    row_number() OVER (PARTITION BY f3.cluster ORDER BY f3."timestamp") AS r
  FROM f3 JOIN tgt ON f3."timestamp" = tgt."timestamp" AND f3.cluster = tgt.cluster
), nb AS (SELECT *, {_TR_NB} FROM j {_TR_WIN}),
filled AS (SELECT * EXCLUDE ({", ".join(_NS)}), {_TR_FILL} FROM nb),
kept AS (SELECT * FROM filled WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _NS)}),
lagged AS (
  SELECT *, lag(pipelines_status_frame_count) OVER w AS pf, lag(pipelines_status_elapsed_time) OVER w AS pe
  FROM kept WINDOW w AS (PARTITION BY cluster ORDER BY "timestamp")
), out AS (
  SELECT *,
    CASE WHEN pe IS NULL THEN 0.0 WHEN pipelines_status_elapsed_time - pe <> 0
         THEN (pipelines_status_frame_count - pf) / (pipelines_status_elapsed_time - pe) ELSE 0.0 END AS fps_new,
    least(greatest(pipelines_status_realtime_pipeline_latency, 0.0), 1.0) AS lat
  FROM lagged
)
SELECT "timestamp", cluster, pipeline_id, pipelines_status_avg_fps, pipelines_status_avg_pipeline_latency,
  pipelines_status_count_pipeline_latency, pipelines_status_elapsed_time, pipelines_status_frame_count,
  lat AS pipelines_status_realtime_pipeline_latency, pipelines_status_start_time, pipelines_status_sum_pipeline_latency,
  fps_new AS pipelines_status_idelta_fps, {", ".join(_NS)},
  CASE WHEN fps_new < 20 OR fps_new > 30 OR lat < 0.001 OR lat > 0.2 THEN 0.0
       ELSE 0.5 * (fps_new - 20) / 10 + 0.5 * (1 - (lat - 0.001) / 0.199) END AS "QoS"
FROM out
"""

ARCHIVE_APPEND_SQL = """
WITH c AS (SELECT max(exported_at) - INTERVAL 24 HOUR AS cut FROM telemetry)
SELECT * EXCLUDE (k) FROM (
  SELECT t.*, row_number() OVER (PARTITION BY "timestamp", cluster, pipeline_id
    ORDER BY t.exported_at > c.cut, exported_at, source_file NULLS FIRST, """ + TELEMETRY_ORDER_SQL.split(
    "source_file NULLS FIRST, ", 1)[1] + """) AS k
  FROM telemetry t CROSS JOIN c
) WHERE k = 1
"""

_STREAM_ROWS = """
rows AS (
  SELECT "timestamp", coalesce(cluster, 'no_cluster') AS cluster, pipelines_status_realtime_pipeline_latency AS l
  FROM telemetry
  WHERE NOT (isnan(pipelines_status_realtime_pipeline_latency)
             OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')
)
"""

STREAM_QOS_TUMBLING_SQL = "WITH " + _STREAM_ROWS + """
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start, cluster, avg(l) AS avg, max(l) AS max,
       count(*) AS n
FROM rows GROUP BY 1, 2
"""

STREAM_FORECAST_SQL = """
WITH a AS (
  SELECT cluster, "timestamp",
    avg(CASE WHEN isnan(pipelines_status_realtime_pipeline_latency)
             OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan' THEN NULL
             ELSE pipelines_status_realtime_pipeline_latency END) AS l
  FROM telemetry WHERE cluster IS NOT NULL GROUP BY 1, 2
), latest AS (SELECT cluster, arg_max(l, "timestamp") AS l, max("timestamp") AS ts FROM a WHERE l IS NOT NULL GROUP BY 1)
SELECT (epoch(ts)::BIGINT + 30 * s.step)::BIGINT AS "timestamp", cluster, l AS pipelines_status_realtime_pipeline_latency
FROM latest CROSS JOIN (SELECT unnest(range(1, 11)) AS step) s
"""
